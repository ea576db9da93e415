"""Secrets, personal data, language and toxicity. Every credential, address and insult here is made up for the tests."""

from __future__ import annotations

import random
import re
from dataclasses import replace

from quadrante.llm.language import identify_languages, learn_filters, sample_by_language
from quadrante.llm.personal import CARD, PHONE, find_personal_data, luhn, personal_spans, valid_iban
from quadrante.llm.secrets import RULES, scan_unseen, secrets_by_path
from quadrante.llm.toxicity import learn_toxicity, score_toxicity


def random_texts(parts, n=250):
    rng = random.Random(5)
    return [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(n))]


def secrets_by_hand(text):
    text = text or ""
    assign = re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [(m.start(), 0, "assign", m.end()) for m in assign if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_match_brute_force(table):
    parts = ["Token=", "api_key", "'", '"', ": ", "=", "token:", "abc123", "é", "𝄞", "\n", "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "0f", " ", "-", "secret"]
    texts = dict(enumerate(random_texts(parts)))
    docs = table(*texts.items())
    found = secrets_by_path(docs, scan_unseen(docs)).collect()
    assert all([tuple(f) for f in r["findings"] if f["rank"] < 3] == secrets_by_hand(texts[r["doc_id"]]) for r in found) and len(found) == len(texts)


def test_only_unseen_contents_and_rules_are_scanned(table):
    first, second = table((1, "token=abcdef"), (2, "token=abcdef"), (3, None)), table((9, "token=abcdef"), (8, "password: hunter22"))
    ledger = scan_unseen(first).persist()
    assert ledger.count() == 2 and scan_unseen(first, ledger).count() == 0
    new = scan_unseen(second, ledger)
    assert new.count() == 1
    assert {r["doc_id"]: len(r["findings"]) for r in secrets_by_path(second, ledger.union(new)).collect()} == {9: 1, 8: 1}
    changed = (replace(RULES[0], version=2), *RULES[1:])
    again = scan_unseen(first, ledger, rules=changed)
    assert {tuple(r["rules"]) for r in again.collect()} == {("assign@2",)}


def test_personal_data_matches_brute_force(table):
    parts = ["jo.e", "@", "mail-1", ".", "com", "1", "25", "255", "300", ".", " ", "-", "+", "(0)", "4111 1111 1111 1111", "+49 30 1234567", "é", "://", "5500-0000-0000-0004", "x"]
    texts = dict(enumerate(random_texts(parts, 600)))
    digits = lambda s: re.sub("[^0-9]", "", s)

    def by_hand(text):
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
        return [(a, ("email", "ip", "card", "phone")[k], b) for a, k, b in sorted(found)]

    for r in find_personal_data(table(*texts.items())).collect():
        spans = [s for s in zip(r["starts"], r["kinds"], r["ends"], strict=True) if s[1] in ("email", "ip", "card", "phone")]
        assert spans == by_hand(texts[r["doc_id"]])


def test_secrets_in_a_long_text_and_an_empty_table(table):
    # Made-up credentials; the text has 5 MB and 200,000 matches.
    docs = table((1, "token=abc123, é " * 200_000 + "x" * 2_000_000))
    found = secrets_by_path(docs, scan_unseen(docs)).first()["findings"]
    assert len(found) == 200_000 and (found[-1]["start"], found[-1]["end"]) == (199_999 * 16, 199_999 * 16 + 12)
    assert scan_unseen(docs.where("false")).count() == secrets_by_path(docs.where("false"), scan_unseen(docs)).count() == 0


def test_accounts_and_logins_are_validated():
    text = "IBAN: DE89 3704 0044 0532 0130 00, IBAN: DE00 3704 0044 0532 0130 00, ftp://ann:pw@host/x"
    assert [(text[a:b], kind) for a, b, kind in personal_spans(text) if kind in ("iban", "login_url")] == [("DE89 3704 0044 0532 0130 00", "iban"), ("ftp://ann:pw@host", "login_url")]


def test_accounts_end_before_the_next_word():
    # Sample numbers from the standard's documentation; XX is no country.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"]
    accounts.append(next(a for k in range(2, 99) if valid_iban((a := f"XX{k:02} 0000 0000 0000 000").replace(" ", ""))))
    for account in accounts:
        for after in ("", " BIC COBADEFF", " Bank", " 12 EUR", " IBAN DE00 3704", ". A"):
            for before in ("IBAN ", "IBAN DE00 3704 0044 0532 0130 00 IBAN: "):
                text = before + account + after
                assert [text[a:b] for a, b, kind in personal_spans(text) if kind == "iban"] == [account], text


def test_languages_of_held_out_texts(spark, table):
    rng = random.Random(6)
    words = {"aa": ["kato", "miru", "sena", "toki"], "bb": ["grund", "schaf", "wald", "ernst"], "cc": ["éau", "forêt", "çalin", "noël"]}
    text = lambda of: " ".join(rng.choice(words[of]) for _ in range(30))
    filters = learn_filters(table(*[(k, text(of), of) for of in words for k in range(40)], (1, None, "aa"), (2, "x", None)))
    held_out = {k: (text(of), of) for k, of in enumerate(list(words) * 10)}
    docs = table(*[(k, t) for k, (t, _) in held_out.items()], (100, None), (101, ""), (102, "12 %"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, filters).collect()}
    assert all(found[k][0] == of and 0.5 < found[k][1] <= 1 for k, (_, of) in held_out.items())
    assert {found[k] for k in (100, 101, 102)} == {("und", 0.0)}
    assert identify_languages(docs, learn_filters(docs.where("false"))).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_keep_all_their_labelled_rows(table):
    docs = table(*[(k, "x", "common") for k in range(3000)], *[(k, "x", "rare") for k in range(5000, 5012)])
    found = {r["lang"]: r["count"] for r in sample_by_language(docs, rows=300).groupBy("lang").count().collect()}
    assert found["rare"] == 12 and 200 < found["common"] < 400


def test_toxicity_of_held_out_texts(table):
    rng = random.Random(7)
    clean = lambda: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(40))
    toxic = lambda: f"{clean()} {rng.choice(['grobnik', 'zlurm', 'Fnarg'])} {clean()}"
    mixed = [toxic() if k % 10 == 0 else clean() for k in range(600)]
    model = learn_toxicity(table(*[(k, toxic()) for k in range(120)]), table(*enumerate(mixed), (-1, None)), prior=0.1)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(table(*[(k, toxic() if k < 50 else clean()) for k in range(100)], (200, None), (201, "")), model).collect()}
    assert sum((scores[k] >= 0.5) == (k < 50) for k in range(100)) >= 95
    assert scores[200] == scores[201] < 0.5
    untrained = learn_toxicity(table((1, "x")).where("false"), table((1, "x")), prior=0.1)
    assert score_toxicity(table((1, "x")), untrained).first()["score"] < 0.5
