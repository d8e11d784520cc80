"""Made-up texts for the tests: ordinary prose and every odd case the operators promise to handle."""

import random

PROSE = ("the quick report on the harbour was read to the council and it is said that the works "
         "will go on for a year with the money that was set aside in spring for the old bridge").split()

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two three", "x" * 5000, "a b c d e f g a b c d e f g",
    "Tabs\tand\x0bother\x0cspaces\r\nhere", "non breaking space\x1cand\x85more", "ﬁligree Å Å ½ ™",
    "́starts with a mark", "emoji 👩‍👩‍👧 and 漢字かな交じり", "<s> </s> <|endoftext|> <|startoftext|>.",
    "▁marks▁ here ▁", "Don't can't we'll I'd 's", "x.y,z... (a) 12,345.67!!!", "İstanbul ΑΣ ſecret",
    "  leading and trailing  ", "UPPER Lower " * 40, "same line\nsame line\nsame line\nother",
]


def prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(PROSE) + (rng.choice(["", "", "", ",", ".\n"])) for _ in range(words))


def documents(spark, texts):
    """Documents with keys from 0, an extra column whose name clashes with results, and nulls."""
    rows = [(i, text, None, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n long")
