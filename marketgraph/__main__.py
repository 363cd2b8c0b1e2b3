"""Entry point for ``python -m marketgraph`` and for ``spark-submit``."""

from marketgraph.cli import main

if __name__ == "__main__":
    main()
