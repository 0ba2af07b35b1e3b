"""A local Spark session for the corpus operators."""

import os
import tempfile

import pytest

from tickerlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpus-test-")
    return build_session(
        master="local[8]",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "shared"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, numbered from zero, or from full rows."""

    def build(rows):
        rows = [
            row if isinstance(row, tuple) else (i, row, "en", "a", None) for i, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build
