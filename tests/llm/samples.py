"""Small invented documents with the odd rows that corpora have, and word lists like those of the operators."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, part int, host string"


def word_list(text):
    return [w for w in re.split("[ \t\n\x0b\x0c\r]+", text or "") if w]


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(text, seed, changes):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def texts():
    base, passage = prose(1, 120), prose(2, 70)
    found = [None, "", " \n\t", "one", "two words", "Ünï çode▁x \U0001f600 ÀB", "<|endoftext|> <s> <0x0A>", "a\x00b\r\nc"]
    found += [base, base.upper(), base, base + " ", base.replace(" ", "\n", 3)]
    found += [edited(base, i, 1 + i % 12) for i in range(40)]  # near copies on both sides of the threshold
    found += [prose(10 + i, 30) + "\t" + passage + "\n" + prose(50 + i, 20 + i) for i in range(6)]
    found += ["same line\n" * 30, "junk " * 200, "x" * 40_000, prose(99, 9000, 10**6), "É" * 20_000, "SHORT *** text $$$ " * 5]
    return found


def documents(spark, found=None):
    """The texts as a table whose other columns hold nulls and clash with names inside the operators."""
    rows = [(i, t, None, f"host{i % 3}" if i % 5 else None, None, "x", 7, "y") for i, t in enumerate(texts() if found is None else found)]
    return spark.createDataFrame(rows, SCHEMA)
