"""All chat turns in this file are synthetic test data."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from macropanel.llm import jobs, quotations
from macropanel.llm.tree_order import compute_preorder
from macropanel.sources.inputs import read_table
from tests.llm.corpus import random_text, make_df, with_clashing_columns
from tests.support import tuples


def make_conversations(spark, rows):
    return with_clashing_columns(make_df(spark, jobs.CONVERSATIONS.ddl, rows))


def depth_first(parents: dict[int, int | None], root: int) -> list[int]:
    order, stack = [], [root]
    while stack:
        order.append(stack.pop())
        stack += sorted(
            (n for n, parent in parents.items() if parent == order[-1]), reverse=True
        )
    return order


def test_parses_quote_levels_attributions_and_code_blocks(spark):
    text = "Hi\nOn Monday, Ann wrote:\n\n> > old\n>>>older\n > new\na > b\n```\n>>> 1\n```\n> last"
    parsed = spark.range(1).select(
        quotations.parse_quote_lines(lit(text)), quotations.strip_quotes(lit(text))
    )
    lines, unquoted_text = parsed.first()
    quoted_lines = [line for line in lines if line.level]
    assert quoted_lines == [(2, "old"), (3, "older"), (1, "new"), (1, "last")]
    assert unquoted_text == "Hi\na > b\n```\n>>> 1\n```"


def test_replies_are_threaded_under_quoted_message(spark):
    texts = [
        "Where shall we meet? I can do any day of the coming week.",
        "What about the budget?",
        "Ann wrote:\n> i can do ANY day\n> of the coming week\nMonday, then.",
        "> What about the budget?\nIt is fine.",
        "> > Where shall we meet? I can do any day of the coming week.\n> Monday, then.\nAgreed.",
        "> Nobody here said this.\n> Said later.\nWho did?",
        "Said later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    threaded = quotations.thread_messages(
        make_conversations(spark, [*rows, (2, 9, "user", texts[3])])
    )
    assert tuples(
        threaded.select("conv_id", "position", "turn", "quoted_turn", "text")
    ) == [
        (1, 0, 0, None, texts[0]),
        (1, 1, 1, None, texts[1]),
        (1, 2, 3, 1, "It is fine."),
        (1, 3, 2, 0, "Monday, then."),
        (1, 4, 4, 2, "Agreed."),
        (1, 5, 5, None, "Who did?"),
        (1, 6, 6, None, "Said later."),
        (2, 0, 9, None, "It is fine."),
    ]


def test_long_random_thread_is_ordered_depth_first(spark, either_route):
    rng = random.Random(0)
    parents = {0: None}
    rows = [(1, 0, "user", random_text(0, 6))]
    for turn in range(1, 120):
        parents[turn] = rng.choice([0, turn - 1, rng.randrange(turn)])
        rows.append(
            (
                1,
                turn,
                "user",
                f"> {random_text(parents[turn], 6)}\n{random_text(turn, 6)}",
            )
        )
    messages = quotations.thread_messages(make_conversations(spark, rows))
    parts = (
        quotations.format_transcripts(messages, "%s: %s\n", 50)
        .orderBy("part")
        .collect()
    )
    order = depth_first(parents, 0)
    assert [part.turns for part in parts] == [order[:50], order[50:100], order[100:]]
    assert "".join(part.text for part in parts) == "".join(
        f"user: {random_text(t, 6)}\n" for t in order
    )


def test_preorder_of_deep_wide_and_single_node_trees(spark):
    deep_tree = {0: None} | {node: max(0, node - 2) for node in range(1, 128)}
    wide_tree = {200: None} | dict.fromkeys(range(201, 233), 200)
    trees = [deep_tree, wide_tree, {300: None}]
    rows = [
        (node, parent, len(tree)) for tree in trees for node, parent in tree.items()
    ]
    expected = [
        (node, i)
        for tree in trees
        for i, node in enumerate(depth_first(tree, min(tree)))
    ]
    nodes = make_df(spark, "node long, parent long, tree_size long", rows)
    assert tuples(compute_preorder(nodes)) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"{random_text(seed, 8)}." for seed in range(20_000))
    rows = [(1, 0, None, "a")] * 2 + [(1, None, "user", "z")]
    rows += [(1, 1, "user", None), (1, 1, "bot", "")]
    rows += [
        (None, 0, "user", long_text),
        (None, 1, "bot", f"{'>' * 9000} {random_text(19_999, 8)}"),
    ]
    assert tuples(jobs.format_chats(make_conversations(spark, rows))) == [
        (None, 0, 2, 1, "0,1", f"<|im_start|>user\n{long_text}<|im_end|>\n"),
        (
            1,
            0,
            4,
            0,
            "0,1,1,",
            "<|im_start|>unknown\na<|im_end|>\n<|im_start|>user\nz<|im_end|>\n",
        ),
    ]
    assert jobs.format_chats(make_conversations(spark, [])).count() == 0


def test_job_preserves_all_generated_messages_and_uses_no_python_udfs(
    spark, data_root, capsys
):
    data_dir = str(data_root / "sf0.01")
    chats = jobs.chat_transcripts(spark, data_dir)
    n_messages = read_table(spark, data_dir, jobs.CONVERSATIONS).count()
    assert chats.agg(F.sum("n_messages")).first()[0] == n_messages
    chats.explain()
    assert "Python" not in capsys.readouterr().out
