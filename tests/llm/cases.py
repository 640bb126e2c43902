"""Small made-up documents for the tests of this folder."""

import random

#: Columns that documents may bring along, named like those that the operators use inside.
CLASHES = ("id", "row_key", "text_hash", "fingerprint", "size", "length", "kept", "items", "spans", "shard", "score", "row", "key")


def frame(spark, rows, id_col="doc_id"):
    """Ids and texts as a table with further columns of clashing names."""
    return spark.createDataFrame(rows, f"{id_col} long, text string").selectExpr("*", *(f"'x' AS {c}" for c in CLASHES))


def odd_rows(text="some words of a text"):
    """Null and repeated ids, null and empty texts, white space only, repeated rows, and characters of 2 to 4 bytes."""
    return [
        (1, text), (1, text), (2, text), (2, "another text"), (None, text), (None, None), (3, None), (4, ""), (5, " \t\n"),
        (6, "é€𝄞 x"), (7, "x\x00y"),
    ]


def mixed_texts(seed, count, words, alphabet):
    """Texts that share passages: each is made of new words and of pieces of the texts before it."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        parts = []
        while len(parts) < rng.randint(0, words):
            if texts and rng.random() < 0.4:
                old = rng.choice(texts).split(" ")
                begin = rng.randrange(len(old))
                parts += old[begin : begin + rng.randint(1, 25)]
            else:
                parts.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 5))))
        texts.append(" ".join(parts))
    return texts


def by_id(result, *columns):
    """Result rows as sorted tuples."""
    return sorted((tuple(r[c] for c in columns) for r in result.collect()), key=repr)
