"""CLI entry point: run `python -m remitlake`, or pass this file to `spark-submit`."""

from remitlake.cli import main

main()
