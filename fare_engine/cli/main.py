"""Parse CLI arguments, run the selected command and map its outcome to an exit code."""

import json
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from fare_engine.cli.commands import COMMANDS
from fare_engine.errors import InputError, QualityGateError
from fare_engine.session import get_session

log = logging.getLogger(__name__)

# A scheduler may retry after FAILED. BAD_DATA is not retryable until the input is corrected.
SUCCEEDED, FAILED, BAD_DATA = 0, 1, 3


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. The selected command's handler is stored in ``args.run``."""
    parser = ArgumentParser(
        "fare_engine", description="Airline fare analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command(subparser))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Print the report to stdout as one JSON line and log to stderr."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fare_engine").setLevel(logging.INFO)
    try:
        report, exit_code = (
            args.run(get_session(f"fare_engine {args.command}"), args),
            SUCCEEDED,
        )
    except InputError as error:
        log.error("%s stopped: %s", args.command, error)
        counters = error.counters if isinstance(error, QualityGateError) else {}
        report, exit_code = {"error": str(error), **counters}, BAD_DATA
    except Exception as error:
        log.exception("%s failed", args.command)
        report, exit_code = {"error": str(error)}, FAILED
    print(json.dumps(report, default=str))
    return exit_code
