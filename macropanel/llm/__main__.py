"""The corpus jobs as commands: `python -m macropanel.llm JOB FOLDER`."""

from macropanel import cli
from macropanel.llm import jobs

COMMANDS = (
    jobs.benchmark_contamination,
    jobs.secret_spans,
    jobs.archived_pages,
    jobs.toxicity_severity,
    jobs.document_licenses,
    jobs.packed_pieces,
    jobs.embedding_duplicates,
    jobs.page_texts,
    jobs.simhash_duplicates,
    jobs.chat_transcripts,
)

if __name__ == "__main__":
    cli.main(jobs={job.__name__: job for job in COMMANDS})
