"""Personal data spans against plain regular expressions, and the trees on unseen examples."""

import re

from tessera.llm import personal_data as pii
from tessera.llm.labelled_spans import labelled_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> set[tuple]:
    found = set()
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {"email": True, "ip": all(int(p.lstrip("0")[:4] or 0) <= 255 for p in match[0].split(".")) if kind == "ip" else False,
                     "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if valid:
                found.add((kind, *match.span()))
    return found


#: Made-up addresses and numbers.
TEXTS = [
    "", None, "no data", "a@b.c+d@e.fg @ x@y é😀 j@é.de ann.lee@mail.example.com", "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.00255 9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112 5500000000000004 1-2", "+1 (743) 555-3824! +12 +49.30 1234567- ++33 1 23 45 67 89 12345678901",
    "a" * 50_000 + " " + "1" * 50_000 + ".2.3.4 " + "x@y" + ".z" * 20_000, "5" * 30 + "@a.b +1" + " " * 3000 + "2", "10.0.0.1 " * 3000,
]


def test_certain_spans_match_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x")], "doc_id long, text string, row string")
    rows = pii.find_personal_data(docs).collect()
    for i, text in enumerate(TEXTS):
        got = [(r["kind"], r["start"], r["stop"]) for r in rows if r["id"] == i and r["certain"]]
        assert set(got) == plain_spans(text or "") and len(got) == len(set(got)) * (2 if i == 3 else 1)
    assert {r["id"] for r in rows} == set(range(len(TEXTS)))


def test_more_spans_by_format_and_context(spark):
    """Made-up contacts: what strict patterns miss is found, look-alikes are not."""
    texts = ["call me on (743) 555-3824 and ask", "write to kim [at] example [dot] org. Thanks", "order 20130105 of the", "since 2013-01-15 and",
             "at 12:30:45 and", "version 1.2.3.4.55, in"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: texts[r["id"]][r["start"]:r["stop"]] for r in pii.find_personal_data(docs).filter("not certain").collect()}
    assert found == {0: "(743) 555-3824", 1: "kim [at] example [dot] org"}


def test_thresholds_hold_on_new_examples(spark):
    model, thresholds = pii.train(spark)
    rows = spark.createDataFrame(labelled_spans(2000, seed=77), "kind string, before string, found string, after string, label int")
    scored = pii._scored(model, rows).collect()
    chosen = [r["label"] for r in scored if r["score"] >= thresholds[r["kind"]]]
    assert sum(chosen) / len(chosen) > 0.98
    assert sum(chosen) / sum(r["label"] for r in scored) > 0.9
