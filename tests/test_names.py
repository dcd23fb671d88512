import unicodedata

import pytest

from macropanel.operators.skew import DEFAULT_GROUP_LIMIT, GROUP_LIMIT_SETTING
from macropanel.plans import auditing
from macropanel.quality import names
from macropanel.session import materialize
from tests.support import configured, run_sql, tuples


def get_deletion_variants(name: str) -> dict[str, int]:
    cleaned = "".join(
        c for c in unicodedata.normalize("NFD", name.lower()) if c.isalnum()
    )
    return {cleaned[:i] + cleaned[i + 1 :]: 1 for i in range(len(cleaned))} | {
        cleaned: 0
    }


@pytest.mark.parametrize("tables", ["generated", "odd"])
def test_suggestions_match_brute_force(spark, as_at_scale, data_root, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else str(data_root / "sf0.01")

    def aggregate_by_name(sql: str) -> dict:
        return dict(
            run_sql(data_dir, f"SELECT country_name, {sql} GROUP BY ALL")
            .to_pandas()
            .to_numpy()
        )

    country_keys = aggregate_by_name("min(country_key) FROM dim_countries")
    variants_by_name = {name: get_deletion_variants(name) for name in country_keys}
    expected = []
    for name, n_rows in sorted(
        aggregate_by_name("count(DISTINCT row_id) FROM staged_panel").items()
    ):
        if name not in variants_by_name:
            variants = get_deletion_variants(name)
            candidates = [
                (
                    variants[variant] + dim_variants[variant],
                    country_keys[dim_name],
                    dim_name,
                )
                for dim_name, dim_variants in variants_by_name.items()
                for variant in variants.keys() & dim_variants.keys()
            ]
            expected.append(
                (name, n_rows, *reversed(min(candidates, default=[None] * 3)))
            )

    assert tuples(auditing.unmapped_name_suggestions(spark, data_dir)) == expected
    assert any(row[2] is not None for row in expected)


@pytest.mark.parametrize(
    "group_limit", [DEFAULT_GROUP_LIMIT, 1], ids=["plain", "crowded"]
)
def test_dimension_names_are_not_broadcast_regardless_of_file_size(
    spark, capsys, group_limit
):
    dim_rows = [(7, "Aldora"), (3, "Aldora"), (5, "Belvia")]
    staged_rows = list(
        enumerate(["Aldora", "ALDORA", "ALDORA", "aldora", "Belva", "Nowhere"])
    )
    countries = materialize(
        spark.createDataFrame(dim_rows, "country_key long, country_name string")
    )
    staged = materialize(
        spark.createDataFrame(staged_rows * 2, "row_id long, country_name string")
    )
    with configured(spark, {GROUP_LIMIT_SETTING: str(group_limit)}):
        suggestions = names.suggest_names(staged, countries)
        assert sorted(suggestions.collect()) == [
            ("ALDORA", 2, "Aldora", 3, 0),
            ("Belva", 1, "Belvia", 5, 1),
            ("Nowhere", 1, None, None, None),
            ("aldora", 1, "Aldora", 3, 0),
        ]
        suggestions.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan
    assert ("_salt" in plan) == (group_limit == 1)
