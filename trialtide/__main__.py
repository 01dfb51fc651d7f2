"""CLI entry point: `python -m trialtide JOB DATA_DIR [options]`. Also works with spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from trialtide.catalog import Job, discover_jobs
from trialtide.protocol import DEFAULT_PROTOCOL, Protocol
from trialtide.session import create_session
from trialtide.sources.csv_files import write_csv

_CELL_WIDTH = 60


def _get_job_options(job: Job) -> dict[str, object]:
    """Return the job's optional parameters and defaults, expanding `protocol` into its fields."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    if "protocol" in defaults:
        defaults |= asdict(defaults.pop("protocol"))
    return {k: v for k, v in defaults.items() if v is not None or k.endswith("_dir")}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    values = default if isinstance(default, tuple) else (default,)
    converter = {date: date.fromisoformat, int: int, float: float}.get(
        type(values[0]), str
    )
    parser.add_argument(
        flag,
        type=converter,
        default=default,
        nargs="*" if isinstance(default, tuple) else None,
        help="default: " + " ".join(map(str, values)),
    )


def _build_parser(catalog: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trialtide", description="Run one job of the study."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in catalog.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables or files")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--csv", help="write the whole result to this new folder instead"
        )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and print or write its result."""
    catalog = discover_jobs()
    args = vars(_build_parser(catalog).parse_args(argv))
    args = {k: tuple(v) if isinstance(v, list) else v for k, v in args.items()}
    job = catalog[args.pop("job")]
    n_rows_to_show = args.pop("show")
    csv_dir = args.pop("csv")
    if "protocol" in inspect.signature(job).parameters:
        protocol_kwargs = {name: args.pop(name) for name in asdict(DEFAULT_PROTOCOL)}
        args["protocol"] = Protocol(**protocol_kwargs)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trialtide").setLevel(logging.INFO)
    result = job(create_session(), args.pop("data_dir"), **args)
    if csv_dir:
        write_csv(result, csv_dir)
    else:
        result.show(n_rows_to_show, truncate=_CELL_WIDTH)


if __name__ == "__main__":
    main()
