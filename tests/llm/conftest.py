"""Shared model and vocabulary fixtures, plus an import check on everything serialized for executors."""

import os
import re
from io import BytesIO
from pathlib import Path
from types import FunctionType

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from closeout.llm.queries import default_vocabulary
from closeout.llm.secret_scan import train_scanner
from closeout.llm.starter_labels import generate_labelled_findings


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabularies")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return default_vocabulary(str(tokenizer_dir))


@pytest.fixture(scope="session")
def scanner(spark):
    return train_scanner(generate_labelled_findings(spark))


class LibraryImportGuard(cloudpickle.Pickler):
    """Pickler that fails if executors would need to import a `closeout` module outside `closeout.llm`."""

    def persistent_id(self, obj):
        module = obj.__module__ if isinstance(obj, (type, FunctionType)) else ""
        assert not re.match(
            r"closeout\.(?!llm)", module or ""
        ), f"Executors would have to import {module}"


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, command):
        LibraryImportGuard(BytesIO()).dump(command)
        return original_dumps(serializer, command)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
