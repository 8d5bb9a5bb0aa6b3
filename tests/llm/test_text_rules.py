import hashlib
import random
import re
from collections import Counter

from verdant.llm.personal_data import passes_luhn, passes_mod_97, personal_data_summary, personal_spans
from verdant.llm.quality_rules import RULES, apply_quality_rules, cheapest_order, quality_rule_report

from .conftest import words_of


def plain_patterns(text):
    """The four plain kinds, straight from their patterns."""

    def digits(s):
        return re.sub("[^0-9]", "", s)

    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]


def test_personal_data_equals_the_plain_patterns(documents):
    """Texts are random strings made up for the test; 4111 1111 1111 1111 is a public test number."""
    pick = random.Random(1)
    parts = ["a", "é", " ", "@", ".", "-", "+", "1", "25", "255", "4111 1111 1111 1111", "mail", "x.y", "(", ")", "\n"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 25))) for _ in range(3000)] + [None, "", "1" * 20_000 + ".1.1.1", "1.2.3.4.5.6.7.8"]
    for r in personal_data_summary(documents(texts, extra=("found", "spans"))).collect():
        want = plain_patterns(texts[r.doc_id] or "")
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), texts[r.doc_id]
        counts = Counter(k for k, _, _ in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        assert r.spans.startswith(joined)


def test_checksums_and_context():
    """Published example numbers."""
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97("GB83WEST12345698765432")
    assert [s[0] for s in personal_spans("number 078-05-1120")] == []
    assert [s[0] for s in personal_spans("her social security number is 078-05-1120")] == ["ssn"]


def test_account_numbers_end_where_their_country_says():
    """Published example numbers; the words around them are made up for the test."""
    for number in ("GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"):
        for before in ("", "IBAN ", "REF AB12 "):
            for after in ("", " BIC: DEUTDEFF", " EUR 50", " 2024", ", due", "\nTOTAL 12"):
                found = [(a, b) for kind, a, b, _ in personal_spans(before + number + after) if kind == "iban"]
                assert found == [(len(before), len(before) + len(number))], before + number + after
    assert "iban" not in [s[0] for s in personal_spans("GB83 WEST 1234 5698 7654 32 EUR 50")]
    other = "ZZ" + f"{98 - int('12345678901234' + '353500') % 97:02}" + "12345678901234"
    assert [s[:3] for s in personal_spans(other + " EUR") if s[0] == "iban"] == [("iban", 0, len(other))]


def test_secrets_need_a_random_look_and_a_word_that_says_so():
    """The tokens and keys are made up for the test."""
    code = "9f3a77c01be24d5586aa"
    for before, after in (('token = "', '"'), ("API_KEY: ", ""), ("", " is the new password"), ("Authorization: Bearer ", "\n")):
        found = [(a, b) for kind, a, b, _ in personal_spans(before + code + after) if kind == "secret"]
        assert found and found[0][1] - found[0][0] >= len(code), before
    for clean in (f"commit {code} mends the build", "key dates: spring-garden-market-2026", "token " + "a" * 40, "key 1234567890123456789012", "auth/users/settings/page2"):
        assert "secret" not in [s[0] for s in personal_spans(clean)], clean


def measured(text):
    words = words_of(text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(documents):
    pick = random.Random(2)
    parts = ["a", "b", "green", "#x|", "é y", "\n", "\n \n", "\t", "!"]
    texts = [" ".join(pick.choice(parts[: pick.choice([2, 9])]) for _ in range(pick.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n\n ", "word " * 5000, " ".join(f"plant{i} stands" for i in range(40))]
    got = {r.doc_id: r for r in quality_rule_report(documents(texts, extra=("words", "runs", "kept"))).collect()}
    for i, text in enumerate(texts):
        n, _, _, _, repeated = want = measured(text)
        assert tuple(got[i])[1:6] == want, text
        assert got[i].base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert not (got[i].base_failed and got[i].kept)
    assert got[len(texts) - 1].kept
    assert quality_rule_report(documents([])).count() == 0


def test_callers_columns_stay(documents):
    """Columns that have the names of the working steps come back unchanged, the text too."""
    docs = documents([None, "one two"], extra=("words", "lines", "runs"))
    judged = apply_quality_rules(docs)
    assert judged.select(docs.columns).exceptAll(docs).isEmpty()
    assert not [c for c in judged.columns if c.startswith("_")]


def test_verdicts_equal_plain_rules(documents):
    """Each text breaks one rule, or none."""
    plain = " ".join(f"plant{i} stands" for i in range(30))
    texts = {
        plain: True,
        " ".join("a" for _ in range(7)) + " " + " ".join(chr(98 + i % 20) for i in range(30)): False,
        plain + " ####### |||": False,
        plain.upper(): False,
        plain + "!" * 40: False,
        " ".join(str(10_000 + i) for i in range(60)): False,
        "\n".join([*plain.split(" "), *["again"] * 40]): False,
    }
    got = {r.doc_id: r.kept for r in apply_quality_rules(documents(list(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_rules_are_ordered_by_what_earlier_ones_leave():
    """The second rule rejects much, but hardly more than the first has already done."""
    rejected = {("wide", "overlap"): 50, ("wide",): 10, ("overlap",): 1, ("other",): 5, (): 34}
    assert cheapest_order(rejected, {"overlap": 1.0, "wide": 1.0, "other": 1.0}) == ["wide", "other", "overlap"]
    assert cheapest_order(rejected, {"overlap": 0.1, "wide": 9.0, "other": 0.1})[0] == "overlap"
    assert sorted(cheapest_order({}, dict.fromkeys(RULES, 1.0))) == sorted(RULES)
