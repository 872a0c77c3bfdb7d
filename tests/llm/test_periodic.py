"""Periodic runs against a brute-force search of short texts."""

import random
import re

from geotally.llm.periodic import periodic_runs, strongest_run


def brute_force(text, repeats, least):
    """Every run by trying each stretch, and the words that stay."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    size, runs, dropped = len(words), [], set()
    for start in range(size):
        for end in range(start + least, size + 1):
            fits = lambda a, b, q: all(words[i] == words[i + q] for i in range(a, b - q))
            q = next((q for q in range(1, (end - start) // repeats + 1) if fits(start, end, q)), None)
            if q and not (start and words[start - 1] == words[start - 1 + q]) and not (
                    end < size and words[end] == words[end - q]):
                runs.append((start, end - start, q))
                dropped |= set(range(start + q, end))
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(
        w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a", "a " * 30, "\ta b\x0bc\x0cd\r\n " * 9, "x y\x1f " * 12]
    for _ in range(60):
        words = []
        while len(words) < 45:
            unit = [draw.choice("abcd") for _ in range(draw.randint(1, 6))]
            words += unit * draw.choice([1, 1, 2, 3, 5]) + unit[:draw.randint(0, len(unit))]
            words += [f"w{draw.randint(0, 99)}"] * draw.choice([0, 0, 1])
        texts.append(" ".join(words))
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for repeats, least in ((3, 24), (3, 8), (2, 6)):
        found = {r.id: r.f for r in df.select("id", periodic_runs("text", repeats, least).alias("f")).collect()}
        for number, text in enumerate(texts):
            runs, collapsed = brute_force(text, repeats, least)
            assert [tuple(r) for r in found[number].runs] == runs, (text, repeats, least)
            assert found[number].collapsed == collapsed


def test_long_texts(spark):
    """Thousands of words: one word alone, a long period, and a run inside prose."""
    draw = random.Random(6)
    prose = [f"p{int(draw.paretovariate(0.7)) % 5000}" for _ in range(20_000)]
    period = prose[:4_000]
    rows = [(0, " ".join(["same"] * 200_000)), (1, " ".join(period * 4)),
            (2, " ".join(prose[:9_000] + ["la", "li", "lu"] * 20 + prose[9_000:]))]
    df = spark.createDataFrame(rows, "id int, text string")
    got = {r.id: r for r in df.select(
        "id", strongest_run(periodic_runs()["runs"]).alias("best")).collect()}
    assert tuple(got[0].best) == (0, 200_000, 1)
    assert tuple(got[1].best) == (0, 16_000, 4_000)
    assert tuple(got[2].best) == (9_000, 60, 3)


def test_strongest_run_and_empty_table(spark):
    text = " ".join(list("ab") * 12 + ["x"] + list("cd") * 12 + ["y"] + ["e"] * 24)
    df = spark.createDataFrame([(text,), ("plain words",)], "text string")
    runs = df.select(strongest_run(periodic_runs()["runs"]).alias("best")).collect()
    assert tuple(runs[0].best) == (50, 24, 1) and runs[1].best is None
    assert df.limit(0).select(periodic_runs()).collect() == []
