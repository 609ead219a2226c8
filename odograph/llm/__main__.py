"""Command-line interface for the corpus jobs: ``python -m odograph.llm JOB DATA_DIR [options]``."""

from odograph.cli import main
from odograph.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
