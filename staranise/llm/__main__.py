"""Apply one corpus operator to a data folder."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from staranise.llm import jobs
from staranise.session import get_session

JOBS = (
    jobs.repeated_passages,
    jobs.boilerplate_lines,
    jobs.source_mix,
    jobs.document_languages,
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
    jobs.nearest_embeddings,
    jobs.capture_verdicts,
    jobs.personal_data,
    jobs.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="python -m staranise.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "data",
            help="the folder that holds the job's tables, such as documents.parquet",
        )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="write all result rows to this new folder as Parquet",
        )
        for name, default in _get_job_options(job).items():
            arg_type = str if default is None else type(default)
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                default=default,
                help="default: %(default)s",
            )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)

    result = args.job(
        get_session(),
        args.data,
        **{name: getattr(args, name) for name in _get_job_options(args.job)},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return the job's optional parameters and their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


if __name__ == "__main__":
    main()
