"""Entry point for ``python -m marketgraph.llm``."""

from marketgraph.llm.cli import main

if __name__ == "__main__":
    main()
