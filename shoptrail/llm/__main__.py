"""CLI entry point for ``python -m shoptrail.llm``."""

from shoptrail.llm.cli import main

if __name__ == "__main__":
    main()
