import re
from pathlib import Path

from moonledger.catalog import discover_queries
from moonledger.cli import main


def test_cli_lists_every_query_with_its_docstring(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }
