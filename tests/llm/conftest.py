import os
import random

import pytest


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts with copies, edited copies, shared passages, odd white space and nulls."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        text = " ".join(rng.choices(words, k=n))
        return "\n".join(text[i:i + 70] for i in range(0, len(text), 70))

    texts: list[str | None] = [prose(rng.randint(3, 160)) for _ in range(40)]
    shared = prose(60)
    texts += [texts[k] for k in (0, 0, 1)]  # copies
    texts += [texts[2].upper(), f" {texts[3]}\t", f"{prose(20)}\n{shared}", f"{shared}\n{prose(30)}"]
    for k in range(4, 14):  # one word in forty replaced
        edited = texts[k].split(" ")
        texts.append(" ".join("new" if i % 40 == 7 else w for i, w in enumerate(edited)))
    texts += [None, "", " \n\t", "one", "One", "\n\n", "x" * 700, "ab" * 500, prose(20_000)]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus as a table, with columns whose names the operators use themselves."""
    schema = "doc_id long, text string, size long, row string, score double, features string"
    rows = [(i, t, 1, "r", 0.5, None) for i, t in corpus]
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
