"""Run the CLI with ``python -m batchbook``, or by passing this file to spark-submit."""

from batchbook.cli import main

if __name__ == "__main__":
    main()
