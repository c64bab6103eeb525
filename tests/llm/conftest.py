import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

from tradelake.session import local_session

# Made-up rows with the odd cases that every operator must take: null, empty, blank, repeated and long texts.
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards quietly box five heavy jugs of ink "
TEXTS = [
    None, "", "   \n", "one", "Two words", SENTENCE * 3, SENTENCE * 3, SENTENCE.upper() * 3, "intro text " + SENTENCE * 3,
    "été à la plage, où l'eau est très belle " * 4, "zażółć gęślą jaźń " * 5 + SENTENCE, "漢字かな混じり文 😀 " * 9, SENTENCE * 400,
    "short tail " + SENTENCE[:60], "other words entirely " * 12, "a  b\t\tc \r\n d",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, 4, app="tradelake-llm-tests")
    session.conf.set("spark.tradelake.workdir", tempfile.mkdtemp(prefix="tradelake-tests-"))
    yield session


@pytest.fixture(scope="session")
def docs(spark):
    """The odd texts, with columns whose names the operators use inside."""
    rows = [(i * 3, text, "x", i, None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, batch string, label int, shard string").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
