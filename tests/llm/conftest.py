import pytest

WORDS = "amber brook cedar delta ember fjord grove heron inlet jade kelp lunar maple north ocean pearl quartz river stone tidal".split()


@pytest.fixture(scope="session")
def prose():
    """Made-up text: a repeatable run of words that hardly repeats itself."""
    def make(seed: int, n: int) -> str:
        x, out = seed * 7919 + 13, []
        for _ in range(n):
            x = (x * 1103515245 + 12345) % 2**31
            out.append(WORDS[(x >> 16) % len(WORDS)])
        return " ".join(out)

    return make


@pytest.fixture(scope="session")
def documents(spark):
    def make(texts, **extra):
        """One row per text; an extra column has the name of one that operators make."""
        columns = ", ".join(f"{k} string" for k in extra)
        rows = [(k, t, "en", *(v for v in extra.values())) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string" + (f", {columns}" if columns else ""))

    return make
