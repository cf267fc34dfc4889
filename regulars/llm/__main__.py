"""Run one corpus job and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from regulars.errors import DataCheckError, InputError
from regulars.llm import jobs
from regulars.session import build_session
from regulars.sources.outputs import Output
from regulars.sources.scratch import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.archive_pages,
        jobs.url_verdicts,
        jobs.document_languages,
        jobs.toxicity_scores,
        jobs.exact_duplicates,
        jobs.near_duplicates,
        jobs.benchmark_contamination,
        jobs.formatted_chats,
        jobs.bpe_round_trip,
        jobs.token_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="regulars.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder for results and files")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    job = JOBS[args.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if writes_files else {}
    try:
        with scratch_scope(spark):
            result = job(spark, args.data, **job_kwargs)
            Output.named(spark, args.output, f"results/{args.job}").save_table(result)
    except (InputError, DataCheckError) as error:
        parser.exit(1, f"{args.job} failed: {error}\n")


if __name__ == "__main__":
    main()
