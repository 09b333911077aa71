"""Personal data in texts made up for these tests; no address or number is real."""

import re

from reviewlake.llm.personal_data import find_personal_data, reliabilities

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = {
    1: None, 2: "", 3: "a@b.c_d@e.f x@y z@w..v é𝒳 mail me@host.example.org.",
    4: "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255 1.1.1", 5: "4539 1488 0343 6467, 4539148803436467 12345678901234567890",
    6: "+1 (555) 010-9999 +12 +1234567890123456 call +49-30-1234567.", 7: "1" * 50_000 + " " + "a." * 50_000 + "@b.c" * 3,
    8: "1-2-3-4-5-6-7-8-9--4539148803436467 4539148803436467-", 9: "card 4539148803436468 and reach me at jo(at)host.com",
    10: "order 1234567 of 2020",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


def test_spans(documents):
    found = {r["doc_id"]: r for r in find_personal_data(documents(TEXTS)).collect()}
    assert found.keys() == TEXTS.keys()
    for key, text in TEXTS.items():
        assert [(s["kind"], s["start"], s["end"]) for s in found[key]["strict"]] == list(strict(text)), key
    assert {TEXTS[9][s["start"] : s["end"]] for s in found[9]["added"]} == {"4539148803436468", "jo(at)host.com"}
    assert found[10]["added"] == []
    assert find_personal_data(documents({})).count() == 0


def test_reliable_labelers_outvote_noise():
    patterns = [((1, 1, 1, 0), 400), ((0, 0, 0, 1), 400), ((1, 1, 1, 1), 400), ((0, 0, 0, 0), 400)]
    likely = reliabilities(patterns)
    assert min(likely[1, 1, 1, 0], likely[1, 1, 1, 1]) > 0.9 > 0.1 > max(likely[0, 0, 0, 1], likely[0, 0, 0, 0])
