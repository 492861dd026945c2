import random
import re
from collections import Counter

from campusflow.llm.hosts import judge, measure

SCHEMA = "doc_id long, text string, source string, n_words string, host string"


def _plain(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)


def test_measures_equal_their_definition():
    rng = random.Random(1)
    texts = ["", "\n\n", "a b c", "x x x x", "é ü\né ü\n é ü\n"]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", "|"]) for _ in range(n)) for n in range(0, 400, 7)]
    for text in texts:
        assert measure(text.encode()) == _plain(text), text


def test_junk_hosts_go_and_small_hosts_get_the_benefit_of_the_doubt(spark):
    good = " ".join(f"word{i}" for i in range(80))
    symbols = good.replace("word", "#*$")
    rows = [(i, good, "good", "x", "y") for i in range(60)]
    rows += [(100 + i, symbols, "junk", "x", "y") for i in range(40)] + [(140, good, "junk", "x", "y")]
    rows += [(200 + i, f"{good} {i}", f"other{i % 12}", "x", "y") for i in range(60)]
    rows += [(300, symbols, "mixed", "x", "y"), (301, good, "mixed", "x", "y"), (302, good, "mixed", "x", "y")]
    rows += [(400, None, "good", "x", "y"), (401, good, None, "x", "y"), (402, "a b", None, "x", "y"), (401, good, None, "x", "y")]
    got = [(r.doc_id, r.base_failed, r.kept) for r in judge(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(rows)
    verdict = {i: (failed, kept) for i, failed, kept in got}
    assert verdict[0] == verdict[301] == verdict[300] == verdict[401] == (False, True)
    assert verdict[100] == verdict[140] == (False, False)
    assert verdict[400] == verdict[402] == (True, False)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).collect() == []
