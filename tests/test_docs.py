"""Test that the documentation lists every public query and CLI command."""

import re
from pathlib import Path

import pytest

from closeout import models, rehearsals, reports, streaming
from closeout.cli import build_parser

ROOT = Path(__file__).parents[1]


def extract_backticked_names(doc_path):
    return set(re.findall(r"`([\w-]+)`", (ROOT / doc_path).read_text(encoding="utf-8")))


@pytest.mark.parametrize("package", [models, rehearsals, reports, streaming])
def test_catalog_lists_every_query(package):
    assert set(package.__all__) <= extract_backticked_names("docs/catalog.md")


def test_readme_lists_every_command():
    commands = set(
        re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    )
    assert "finalize" in commands
    assert commands <= extract_backticked_names("README.md")
