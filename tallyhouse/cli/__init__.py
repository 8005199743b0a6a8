"""Command-line interface with one subcommand per job. Run `python -m tallyhouse --help` to list them."""

import logging
from collections.abc import Sequence

from tallyhouse.cli.arguments import build_parser
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return (
        options.command(build_session(options.cores, dict(options.conf)), options) or 0
    )
