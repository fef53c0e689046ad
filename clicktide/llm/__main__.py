"""Run a ready-made corpus query: ``python -m clicktide.llm NAME --data-dir ... --save ...``."""

import argparse

from clicktide import cli
from clicktide.llm import queries


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktide.llm", description=queries.__doc__)
    cli.add_commands(parser, cli.functions_of(queries))
    return parser


if __name__ == "__main__":
    cli.execute(build_parser().parse_args())
