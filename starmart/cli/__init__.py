"""Command-line interface. Commands exit with status 1 if a load or check fails, otherwise 0."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.cli.options import build_parser
from starmart.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser(description=__doc__).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    return 0 if arguments.run(spark or build_session(), arguments) else 1
