"""Synthetic test texts and DataFrames, including edge cases that every operator must handle."""

import re
from random import Random

SCHEMA = "doc_id BIGINT, text STRING"
# Possible input column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "kept",
    "spans",
    "node",
    "component_id",
    "n_removed",
    "word",
    "score",
    "seed",
    "ids",
)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words, vocab_size=5000):
    rng = Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def _make_word(word_id):
    return "".join(
        "ba ké di fo gu la mü ne po ru".split()[int(digit)] for digit in str(word_id)
    )


def mutate_text(text, seed, n_substitutions):
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_substitutions):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, schema=SCHEMA, partitions=3):
    """Create a repartitioned DataFrame from `rows` and add `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(rows, schema).repartition(partitions)
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def reference_components(n_nodes, edges):
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def make_repetitive_rows():
    """Build documents with duplicate passages of varying lengths, plus edge-case rows."""
    rng = Random(1)
    passages = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate((11, 12, 13, 49, 50, 51, 70, 200))
    ]
    rows = []
    for doc_id in range(60):
        parts = [
            rng.choice([*passages, generate_text(rng.random(), 30)])
            for _ in range(rng.randint(1, 4))
        ]
        rows.append((doc_id * 7 % 61, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(100 + i, passages[-1]) for i in range(30)]
    rows += [(200 + i, mutate_text(passages[-1], i, 2)) for i in range(10)]
    rows += [
        (300 + seed, " ".join(Random(seed).choices("01", weights=(30, 1), k=400)))
        for seed in range(4)
    ]
    rows += [
        (400, "a" * 700),
        (401, "a " * 300),
        (402, "a " * 70),
        (403, "\0" * 150 + "é😀" * 60),
        (404, "\0" * 101),
    ]
    rows += [
        (500, None),
        (501, ""),
        (502, " \n "),
        (503, "x"),
        (-5, passages[4]),
        (2**62, passages[5]),
    ]
    rows += [(600, generate_text("twin", 80))] * 2 + [
        (601, f"{generate_text('own', 60)} {passages[6]}"),
        (601, generate_text("own", 90)),
    ]
    return [
        *rows,
        (None, f"{passages[6]} tail"),
        (
            700,
            f"{generate_text('long', 25_000)} {generate_text('long', 300)} {passages[7]}",
        ),
    ]
