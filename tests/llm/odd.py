"""Made-up documents with every oddity the jobs must bear."""

from __future__ import annotations

PLAIN = ("the river rose over the old stone bridge while two herons stood still in the reeds and nobody in the "
         "village thought of leaving before the bells had rung").split()

TEXTS = [None, "", " ", "\n\n", "one", "one two three", "a  b   c \n d\t\te  ", "<|endoftext|> ▁ ﬁ 漢字 é  x 😀",
         " ".join(PLAIN), " ".join(PLAIN).upper(), "\n".join(" ".join(PLAIN[i:]) for i in range(9)), "x" * 30_000,
         " ".join(PLAIN * 900), "tab\x0bfeed\x0cline\r\nend"]

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, node long, shard int"


def odd_documents(spark):
    """Every text under its own id, one row three times, and rows with null ids, hosts and extra columns."""
    rows = [(i, t, "en", f"host{i % 3}", None if t is None else len(t), "key", None, 1, 0) for i, t in enumerate(TEXTS)]
    rows += [rows[8]] * 2 + [(None, " ".join(PLAIN), None, None, None, None, None, None, None),
                             (None, "only row of its kind without an id", None, None, None, None, None, None, None),
                             (8, "another text under a repeated id", None, "host1", None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)
