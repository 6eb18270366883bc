"""CLI entry point. Run ``python -m wardlight`` or pass this file to ``spark-submit``."""

from wardlight.cli import main

main()
