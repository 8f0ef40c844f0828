import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, block bigint, shard string, size string, n_words int, id int"


def made_up_texts(seed=7, n=120):
    """Invented texts with copies, shared passages and lines, odd white space and empty ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeéßñ漢🙂") for _ in range(draw.randint(1, 7))) for _ in range(300)]

    def phrase(n):
        return " ".join(draw.choice(words) for _ in range(n))

    shared = [phrase(30) for _ in range(5)]
    texts = ["", None, " \n\t ", "\n", "a", "x" * 120, "x" * 300, "A Line Of Text \n\n a line of text\n", "É " * 40]
    while len(texts) < n:
        kind = draw.random()
        if kind < 0.2:
            texts.append(draw.choice(texts))
        elif kind < 0.4 and texts[-1]:
            at = draw.randrange(len(texts[-1]))
            texts.append(texts[-1][:at] + draw.choice(words) + texts[-1][at:])
        elif kind < 0.6:
            texts.append(f"{phrase(8)}\n{draw.choice(shared)}\n{phrase(draw.randint(1, 40))}")
        else:
            texts.append("\n".join(phrase(draw.randint(0, 30)) for _ in range(draw.randint(1, 6))))
    return texts


def frame(spark, texts, ids=None):
    """Documents with columns named like the operators' own ones."""
    ids = ids or range(len(texts))
    rows = [(i, t, None if k % 11 == 3 else f"s{k * k % 5}", k, "x", "y", 1, 2) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def ids(texts):
    """Shuffled ids, some missing and some repeated."""
    ids = random.Random(3).sample(range(-5, 1000), len(texts))
    ids[20] = ids[21] = None
    ids[30] = ids[31]
    return ids


@pytest.fixture(scope="module")
def docs(spark, texts, ids):
    return frame(spark, texts, ids).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
