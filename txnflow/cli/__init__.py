"""Command-line interface. Results are written to stdout as JSON lines, and logs to stderr."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from txnflow.cli.arguments import parse_arguments
from txnflow.errors import TxnflowError
from txnflow.session import start_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnflow").setLevel(logging.INFO)
    try:
        args.handler(
            spark or start_session(f"txnflow {args.command}", args.master), args
        )
    except (TxnflowError, AnalysisException, OSError, ValueError) as error:
        print(f"txnflow {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
