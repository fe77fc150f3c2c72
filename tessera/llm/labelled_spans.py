"""Labelled examples for telling personal data from look-alikes.

All names, numbers and addresses are made up by rule from a fixed seed; none belongs to anybody.
"""

from __future__ import annotations

import random

PHONE_LEADS = ["call me on", "phone:", "tel.", "Tel:", "my mobile is", "fax", "please ring", "text", "Telefon", "Tél.", "teléfono",
               "cell", "reach us at", "hotline", "dial", "contact"]
NUMBER_LEADS = ["order", "invoice no.", "page", "ISBN", "between", "version", "dated", "part", "rows", "item", "since", "ref.",
                "section", "lines", "from", "until", "total", "account", "size", "score"]
PLAIN_LEADS = ["and", "the", "in", "of", "de", "la", "und", "is", "with", ""]
NAMES = ["ana", "j.doe", "kim", "lee.b", "sales", "office", "info", "tom"]
HOSTS = ["example", "mail", "school", "firm", "shop"]
PHONES = ["({3}) {3}-{4}", "{3}-{3}-{4}", "0{2} {4} {4}", "0{3} {3} {3}", "0{3}/{6}", "{3}.{3}.{4}", "0{2}-{4}-{4}", "({4}) {6}"]
NUMBERS = ["{8}", "{10}", "{4}-{4}", "20{2}-0{1}-1{1}", "1{1}.0{1}.20{2}", "{1}.{1}.{1}.{1}.{2}", "{3} {3} {3}", "978-{1}-{4}-{4}-{1}",
           "{4} - {4}", "{2} {2} {2} {2}", "0.{7}", "{12}", "19{2}/20{2}", "{16}", "{5}-{4}"]


def labelled_spans(count: int = 4000, seed: int = 5) -> list[tuple[str, str, str, str, int]]:
    """Rows (kind, text before, found text, text after, 1 for personal data); ``count`` bounds their number."""
    draw = random.Random(seed)

    def fill(shape: str) -> str:
        for n in range(1, 17):
            while f"{{{n}}}" in shape:
                shape = shape.replace(f"{{{n}}}", "".join(draw.choice("123456789") for _ in range(n)), 1)
        return shape

    def hexadecimal(n: int) -> str:
        return "".join(draw.choice("0123456789abcdef") for _ in range(n))

    rows = []
    while len(rows) < count:
        kind, real = draw.choice(["phone", "phone", "email", "ip"]), draw.random() < 0.5
        after = draw.choice([" ", ". ", ", ", " and ", "\n"]) + draw.choice(PLAIN_LEADS)
        if kind == "phone":
            lead = draw.choice(PHONE_LEADS if real else NUMBER_LEADS + PLAIN_LEADS)
            text = fill(draw.choice(PHONES if real else NUMBERS))
        elif kind == "email":
            lead = draw.choice(["write to", "mail", "contact", *PLAIN_LEADS])
            at, dot = draw.choice([(" [at] ", " [dot] "), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]")])
            text = f"{draw.choice(NAMES)}{at}{draw.choice(HOSTS)}{dot}{draw.choice(['com', 'org', 'net', 'de'])}"
            if not real:
                text = f"{draw.choice(['look', 'meet', 'sold', 'was'])} (at) {draw.choice(['noon', 'cost', 'home'])}.{draw.choice(['Then', 'And', 'We'])}"
        else:
            lead = draw.choice(["host", "server", "from", *PLAIN_LEADS])
            text = ":".join(hexadecimal(draw.choice([3, 4])) for _ in range(8))
            if not real:
                text = draw.choice([fill("1{1}:2{1}:3{1}"), ":".join(hexadecimal(2) for _ in range(6)), fill("{1}:{2}:{2}")])
        rows.append((kind, f"{draw.choice(PLAIN_LEADS)} {lead} ", text, after, int(real)))
    return rows
