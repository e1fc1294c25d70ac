"""Toxicity, quality rules, licence notices and personal data on small invented texts."""

from __future__ import annotations

import hashlib
import re
import time
from math import comb

import pytest
from pyspark.sql import functions as F

from thermogrid.llm import licence_notices, personal_data, quality_rules, toxicity
from thermogrid.llm.storage import read_documents, read_labels

COLUMNS = "doc_id long, text string, lang string, score string, label string"  # the last two are named like columns of the models


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 3 == 0 else "en", "own", "own") for i, t in enumerate(texts)], COLUMNS)


def test_toxicity_on_held_out_labels(spark, data_root):
    docs, labels = (read(spark, str(data_root / "sf0.1")) for read in (read_documents, read_labels))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    rows = toxicity.fit(docs, labels.where(~held)).scored(docs.select("doc_id", "text")).join(labels.where(held), "doc_id").collect()
    right = [r for r in rows if (r.score >= 0.5) == (r.toxic == 1)]
    caught = [r for r in right if r.toxic == 1]
    assert len(right) >= 0.98 * len(rows) and len(caught) >= 0.9 * sum(r.toxic == 1 for r in rows)


def test_toxicity_without_examples_and_with_odd_texts(spark):
    docs = frame(spark, [None, "", "a" * 50_000, "You 1D10T!!", "same", "same"])
    model = toxicity.fit(docs, spark.createDataFrame([(3, None)], "doc_id long, toxic int"))
    assert [r.score for r in model.scored(docs).collect()] == [0.0] * 6
    assert model.keep_below(docs, 0.5).columns == docs.columns and model.keep_below(docs.where("false"), 0.5).count() == 0
    plain, disguised = (dict(zip(toxicity.FEATURES, toxicity.features(t, frozenset(["idio"])))) for t in ("You idiot", "you 1di0t"))
    assert plain["near_second_person"] == 1 and plain["obfuscation"] == 0 and disguised["obfuscation"] == pytest.approx(100 / 3)


def test_repeated_words_equal_brute_force():
    texts = ["a b c d e f g h " * 3, "x " * 30, "a b c d e f g h i j k", "", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 0"]
    for words in (t.encode().split() for t in texts):
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert quality_rules.repeated_words(words) == len(covered)


def test_binomial_tail_equals_the_sum():
    for k, n, p in [(0, 10, 0.1), (3, 50, 0.02), (20, 40, 0.6), (7, 7, 0.5)]:
        assert quality_rules.binomial_below(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


def test_cutoffs_stop_at_the_first_unproven_one():
    good = {"en": 5000}
    assert quality_rules.proven_cutoffs({("en", "symbols"): [0, 1, 2, 300, 0]}, good) == {("en", "symbols"): 0.5}
    assert quality_rules.proven_cutoffs({("en", "symbols"): [0, 0]}, {"en": 100}) == {}


def test_a_proven_cutoff_rejects_what_the_limits_pass(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(25)) for i in range(400)]
    texts.append(" ".join(f"#{j}" for j in range(25)))
    docs = spark.createDataFrame([(i, t, "fr") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality_rules.judge(docs, spark.range(400).selectExpr("id as doc_id", "1 as quality")).collect()}
    assert not rows[400].base_failed and not rows[400].kept and all(rows[i].kept for i in range(400))


def test_quality_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    texts = [None, "", clean, "many words " * 40, clean + "\n" + clean, "#" * 30_000] + [f"{clean} {i}" for i in range(3)]
    docs, labels = frame(spark, texts), spark.createDataFrame([(2, 1), (2, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    assert [rows[i].kept for i in range(len(texts))] == [False, False, True, False, False, False, True, True, True]
    assert rows[4].n_dup_lines == 1 and rows[4].n_repeat_words == 80 and rows[5].n_symbols == 30_000
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 6, 7, 8}
    assert quality_rules.keep_good(docs.where("false"), labels).count() == 0


def test_licence_notices(spark):
    texts = [None, "", "CC-BY-NC cc by nc, under the MIT license!", "Under the MlT lisense of 2020", "Apache License, Version 3", "mit " * 5000,
             "GNU General Public License, version 3"]
    rows = {r.doc_id: r for r in licence_notices.notice_report(frame(spark, texts), ["under the mit license", "cc by nc"]).collect()}
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word, rows[2].base_labels) == (3, 0, 6, "cc-by-nc,mit")
    assert rows[3].n_base == 0 and rows[3].first_word is None and rows[3].labels == "mit" and 0.8 < rows[3].score < 1
    assert [rows[i].labels for i in (0, 1, 4, 5, 6)] == ["", "", "", "", "gpl-3"] and rows[5].n_words == 5000
    found = licence_notices.find_notices(frame(spark, texts)).where("doc_id = 3").first().matches[0]
    assert (found.found, found.first_word, found.edits) == ("under the mlt lisense", 0, 2)


def test_other_licences_are_not_misspelt_ones():
    notices = [licence_notices.Notice(*x) for x in licence_notices.NOTICES.items()]
    labels = lambda text: {m[0] for m in licence_notices.notices_in(text, notices)[1]}
    for text in ("BSD 2-Clause License", "under the MPL license", "under the NIT license", "Creative Commons Attribution Commercial", "Apache License, Version 12",
                 "GNU General Public License version 1"):
        assert labels(text) == set(), text
    # These are misspelt for the test.
    for text, label in {"BSD 3-Cluase License": "bsd-3-clause", "BSD3 Clause Licence": "bsd-3-clause", "undr the MIT lisense": "mit", "under the MITlicense": "mit",
                        "Creative Comons Atribution Non-Commercial": "cc-by-nc", "Apache Licence Version2": "apache-2", "GNU General Publik Licence, version 3": "gpl-3"}.items():
        assert labels(text) == {label}, text


def plain_spans(text):
    """The formats without any of the precautions against slow matching."""
    luhn = lambda v: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(re.sub(r"\D", "", v)[::-1])) % 10 == 0
    digits = lambda v: len(re.sub(r"[^0-9]", "", v))
    formats = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
               ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
               ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= digits(v) <= 19 and luhn(v)),
               ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= digits(v) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, p, valid in formats for m in re.finditer(p, text or "") if valid(m[0])]


def test_personal_data_formats(spark):
    # All addresses and numbers are made up for the test.
    texts = [None, "", "a@b.com_x@d.org a@b.c.", "1.2.3.4.5.6.7.8 300.1.1.1 0001.02.3.255", "4111 1111 1111 1111 4111-1111-1111-1111x 41111111111111112345",
             "+1 (555) 123-4567) +1  2 +12345678901234567 ++49 30 123456", "😀 x@y.zz é a%b@c-d.e1.f2", "4539 1488 0343 6467 12 5 -6 7", "x@y.zzx@y.zz,5 4539148803436467"]
    for r in personal_data.personal_data_report(frame(spark, texts)).collect():
        spans = plain_spans(texts[r.doc_id])
        assert r.spans == ",".join(spans) and r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(spans)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame(spark, texts)).collect()}
    assert masked[6] == "😀 [email] é [email]" and masked[0] is None and masked[1] == ""
    assert personal_data.personal_data_report(frame(spark, texts).where("false")).count() == 0


def test_long_runs_are_searched_once(spark):
    texts = ["a" * 200_000 + "@", "1" * 200_000, "a.b." * 20_000 + "@x.y" + ".c" * 20_000]
    rows = personal_data.personal_data_report(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_email for r in rows] == [0, 0, 1]


def test_secrets_are_found_and_masked(spark):
    # Secrets are made up for the test.
    texts = [f'set token = "{i}a{i}b4c{i}d5e" now' for i in range(6)] + ["the token | 9f8e7d6c5b4a3210 | is old", "token = unknown", "API_KEY:'k3y-0f-sorts' x", "a tokenizer: 12345678"]
    rows = {r.doc_id: r for r in personal_data.personal_data_report(frame(spark, texts)).collect()}
    assert [rows[i].spans for i in (0, 6, 7, 8, 9)] == ["secret:13:23", "secret:12:28", "", "secret:9:21", ""]
    assert rows[0].n_card == 0 and rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame(spark, texts)).collect()}
    assert masked[0] == 'set token = "[secret]" now' and masked[6] == "the token | [secret] | is old"


def test_time_follows_the_number_of_identifiers(spark):
    # Addresses and numbers are made up for the test.
    def seconds(n):
        docs = frame(spark, [" ".join(f"user{i}@example.org has 55{i:06} and" for i in range(n))])
        start = time.monotonic()
        assert personal_data.mentions(docs).selectExpr("size(_base) as a", "size(_other) as b").first() == (n, n)
        return time.monotonic() - start

    seconds(10)
    assert seconds(40_000) < 8 * (seconds(10_000) + 0.5)


def test_contexts_reveal_further_identifiers(spark):
    # Numbers are made up for the test.
    known = [f"please phone +1 555 01{i:02d} 234 today" for i in range(8)]
    texts = [*known, "please phone 0555-123-9876 today", "the year 20245 was good", "the 1234567 the"]
    rows = {r.doc_id: r.spans for r in personal_data.personal_data_report(frame(spark, texts)).collect()}
    assert rows[8] == "phone:13:26" and rows[9] == rows[10] == ""


def test_rare_contexts_count_beside_thousands_of_common_ones(spark):
    # Words, addresses and the number are made up for the test.
    common = ["".join(chr(97 + int(d)) for d in f"{i:04}") for i in range(5001)]
    texts = [f"{word} {word}.{i}@x.org" for word in common for i in range(4)] + [f"member m{i}@y.org" for i in range(3)] + ["member 0555-123-9876"]
    rows = personal_data.personal_data_report(frame(spark, texts)).where(f"doc_id = {len(texts) - 1}").collect()
    assert [r.spans for r in rows] == ["email:7:20"]


def test_contexts_with_hyphens_and_without_a_blank(spark):
    # Numbers are made up for the test.
    ends = "red blue green pink grey".split()
    texts = [f"Telefon-Nr.: +49 555 01{i} 234 {end}" for i, end in enumerate(ends)] + [f"call/fax:+49 555 02{i} 234 {end}" for i, end in enumerate(ends)]
    texts += ["Telefon-Nr.: 0555-123-9876", "call/fax: 0555-123-9876"] + ["an e-mail", "the email", "e-mail 20245"] * 3 + [f"e-mail a{i}@x.org" for i in range(4)]
    rows = {r.doc_id: r.spans for r in personal_data.personal_data_report(frame(spark, texts)).collect()}
    assert (rows[10], rows[11], rows[14]) == ("phone:13:26", "phone:10:23", "")
