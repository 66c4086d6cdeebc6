import pytest

#: Odd texts that every operator must bear: null, empty, blank, long words, other scripts, repeated rows.
ODD_TEXTS = [None, "", " \n\t ", "a", "x" * 3000, "中文 été \U0001F642", "Same text twice.", "Same text twice.", "1 2 3"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents with nulls in any column, repeated rows and extra columns named like results."""
    rows = [(i if i != 3 else None, t, None if i % 2 else "en", "n", 1) for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, N_Tokens string, score int")
