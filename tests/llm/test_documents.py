"""Operators on documents against plain definitions."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tradelake.llm import batches, language_model, languages, licence_scan, licences, near_duplicates, packing, repeats, secrets, sentencepieces
from tradelake.llm.textbytes import SpanHash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture
def small_batches(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 3000)
    monkeypatch.setattr(repeats, "SHARD_KEYS", 200)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 3000)


@pytest.mark.parametrize("length", [12, 50])
def test_repeated_passages(docs, empty, small_batches, length):
    seen = set()
    got = {r.doc_id: r for r in repeats.repeated_passages(docs, length).collect()}
    for row in sorted(docs.collect()):
        data = (row.text or "").encode()
        gone, own = bytearray(len(data)), set()
        for i in range(len(data) - length + 1):
            own.add(data[i : i + length])
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
        seen |= own
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", gone))
        found = got[row.doc_id]
        assert (found.n_bytes, found.n_removed, found.n_spans) == (len(data), sum(gone), spans)
        assert found.kept == kept and found.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeats.repeated_passages(empty, length).count() == 0


def test_a_common_phrase_in_different_surroundings_stays(spark):
    # Random letters around one phrase: no string of 50 bytes occurs twice. The phrase is the one of 5,000 with
    # the least hash, so that nearly all strings are filed under it.
    rng = np.random.default_rng(11)
    letters = rng.choice(np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8), (400_000, 52)).tobytes().decode()
    at = 24 * int(np.argmin(SpanHash(np.frombuffer(letters[:120_000].encode(), np.uint8)).windows(24)[::24]))
    texts = [letters[i : i + 26] + letters[at : at + 24] + letters[i + 26 : i + 52] for i in range(0, len(letters), 52)]
    df = spark.createDataFrame(pd.DataFrame({"doc_id": range(len(texts)), "text": texts})).repartition(8)
    assert repeats.repeated_passages(df, 50).where("n_removed > 0").count() == 0


@pytest.mark.parametrize("size", [1, 2, 5])
def test_near_duplicates(docs, empty, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 20)
    sets = {}
    for row in docs.collect():
        w = words(row.text)
        sets[row.doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty, size).count() == 0


def test_documents_are_never_broadcast_to_join_their_groups(docs, capsys):
    near_duplicates.near_duplicates(docs).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("rows, free", [(200, 0), (200, 3), (200, 60), (200, 200)])
def test_rest_of_a_hot_group_meets(spark, rows, free):
    df = spark.range(rows).select(F.lit(1).alias("g"), F.col("id").alias("doc_id"), F.lit(1).alias("one"), (F.col("id") >= free).alias("linked"))
    parts = {}
    for r in near_duplicates._remaining(df, ["g"], "one", 20).collect():
        parts.setdefault(r.part, set()).add(r.doc_id)
    meet = {(a, b) for own in parts.values() for a in own for b in own}
    assert meet >= {(a, b) for a in range(free) for b in range(rows)}


def test_rows_sent_for_a_hot_group_grow_with_it(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 20)
    sent = []
    for size in (200, 400, 800):
        made = spark.range(size).select(
            F.col("id").alias("doc_id"), F.lit(0).alias("at"), F.lit(5).alias("value"),
            F.transform(F.sequence(F.lit(0), F.lit(31)), lambda x: F.when(x == F.col("id") % 32, F.col("id").cast("int")).otherwise(x)).alias("signature"),
        )
        # All but one are like the least document.
        made = made.withColumn("signature", F.when(F.col("doc_id") == 7, F.array_repeat(F.lit(-1), 32)).otherwise(F.col("signature")))
        links, rest = near_duplicates._long_lists(made, 13)
        assert links.count() == size - 2
        sent.append(rest.count())
    assert sent[1] <= 2.2 * sent[0] and sent[2] <= 2.2 * sent[1] and sent[2] <= 1.2 * 800


def test_text_scores(docs, empty, small_batches):
    held = lambda i: i % 4 == 0
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    taught = [t for i, ts in tokens.items() if not held(i) for t in ts]
    count = {t: taught.count(t) for t in set(taught)}
    for i, ts in tokens.items():
        base = sum(math.log10((count.get(t, 0) + 0.5) / (len(taught) + 0.5 * (len(count) + 1))) for t in ts)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ts), sum(t in count for t in ts), len(taught))
        assert row.base_score == pytest.approx(base) and row.score <= 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_elias_fano_keeps_sorted_numbers():
    for values in ([], [0], [5, 5, 9], sorted(np.random.default_rng(1).integers(0, 2**60, 500).tolist())):
        assert language_model.EliasFano(np.array(values, np.uint64)).values().tolist() == values


def test_packing(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, size = Tokenizer.from_file(path), 64
    special = docs.sparkSession.createDataFrame([(1000, "a <|endoftext|> b")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(special)
    placed = packing.pack_documents(docs, path, size=size, keep_ids=True).collect()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((p for p in placed if p.doc_id == row.doc_id), key=lambda p: p.piece)
        assert [x for p in pieces for x in np.frombuffer(p.ids, "<u4")] == ids
        assert all(p.length == size for p in pieces[1:]) and all(p.ids_crc32 == zlib.crc32(p.ids) for p in pieces)
    sequences = {}
    for p in placed:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= size
    assert packing.pack_documents(empty, path).count() == 0


def test_plan_uses_every_document_of_a_large_histogram():
    histogram = np.random.default_rng(3).integers(0, 10**6, 1025)
    histogram[0] = 0
    used, sequences = np.zeros(1025, np.int64), 0
    for lengths, times in packing.plan_sequences(histogram, 1024):
        assert sum(lengths) <= 1024
        np.add.at(used, list(lengths), times)
        sequences += times
    assert (used == histogram).all()
    least = max((histogram * np.arange(1025)).sum() / 1024, histogram[513:].sum())
    assert sequences <= 1.02 * least


def test_pieces_equal_the_models_own(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in sentencepieces.encode_texts(docs, path).collect():
        assert row.ids == own.encode(texts[row.doc_id]) and row.decoded == texts[row.doc_id] and row.n_ids == len(row.ids)
    assert sentencepieces.encode_texts(empty, path).count() == 0


def test_languages(spark, docs, empty):
    # Made-up labelled texts.
    texts = {"en": "the cat and the dog are in the house with that man", "fr": "le chat et le chien sont dans la maison avec cet homme",
             "de": "der hund und die katze sind mit dem mann in dem haus"}
    model = languages.fit_languages(spark.createDataFrame([(t, lang) for lang, t in texts.items()] + [(None, "en"), ("x", None)], "text string, lang string"))
    asked = [(1, "the man and the dog", "en"), (2, "le chien et la maison", "fr"), (3, None, "und"), (4, "12 + 3", "und"), (5, "", "und"),
             (6, "der mann und die katze sind in dem haus " * 3 + "the cat", "de")]
    got = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()}
    assert {i: got[i].lang_pred for i in got} == {i: lang for i, _, lang in asked}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert languages.identify_languages(docs, model).count() == docs.count()
    nothing = languages.fit_languages(empty.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}


def test_a_text_may_mix_many_languages(spark):
    # Made-up languages, each with letters of its own.
    texts = {f"l{i}": " ".join(a + b + a for a in part for b in part) for i, part in enumerate(["abc", "def", "ghi", "jkl", "mno", "pqr", "stu"])}
    model = languages.fit_languages(spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string"))
    mixed = [(n, " ".join(list(texts.values())[:n] * 5)) for n in (1, 4, 6)]
    got = languages.identify_languages(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()
    assert {r.doc_id: set(r.languages) for r in got} == {n: set(list(texts)[:n]) for n in (1, 4, 6)}


def test_licences(spark, docs):
    texts = ["Copyright (c) 2020 Ann\n\n" + licence_scan.known_texts()[0][1], "Some text.\nReleased under the MIT LICENCE!", None, "", "a licence"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in licence_scan.find_licences(rows).collect()} == {(0, "MIT", "document", 1), (1, "MIT", "line", 1)}
    assert licence_scan.find_licences(docs).count() == 0


def test_full_licence_texts_and_headers(spark):
    stored = licences.stored_texts()
    mit = next(text for name, text in licences.TEXTS if name == "MIT")
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file\nimport os'
    texts = [*stored, ("MIT", f"# A tool\n\nIt does things.\n\n## License\n\n{mit}\n\nThanks!"), ("Apache-2.0", header)]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.licence, r.unit, r.matches) for r in licence_scan.find_licences(rows).collect()}
    units = ["document"] * len(stored) + ["passage", "line"]
    assert got >= {(i, name, unit, 1) for i, ((name, _), unit) in enumerate(zip(texts, units, strict=True))}


def test_secrets(spark, docs, empty):
    forest = secrets.train_secret_forest(spark, secrets.starter_findings())
    # All of these keys are made up.
    texts = [
        'set token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" here', "see src/main/report/version/2024 for more", None, "",
        "API_KEY=Zk3v9QpL7xTn2RwY8sBd5FgH", "commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8",
    ]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    assert {r.doc_id for r in secrets.find_secrets(rows, forest).collect()} == {0, 4}
    clean = {r.doc_id: r for r in secrets.redact_secrets(rows, forest).collect()}
    assert clean[0].text == 'set token = "[secret]" here' and clean[4].text == "API_KEY=[secret]"
    assert all(clean[i].text == texts[i] for i in (1, 2, 3, 5)) and clean[0].value == "kept"
    assert secrets.find_secrets(docs, forest).count() == secrets.find_secrets(empty, forest).count() == 0


def test_keys_of_any_length_in_touching_texts(spark):
    forest = secrets.train_secret_forest(spark, secrets.starter_findings())
    draw = lambda i, size: "".join(np.random.default_rng(i).choice(list("ABCDEFGHIJabcdefghij0123456789"), size))
    # All of these keys are made up: texts that are one key each, and one key of 9000 characters.
    rows = [(i, draw(i, 40)) for i in range(200)] + [(200, f'token = "{draw(200, 9000)}"')]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, len(r.value)) for r in secrets.find_candidates(docs).collect()} == {(i, 40) for i in range(200)} | {(200, 9000)}
    assert secrets.redact_secrets(docs, forest).where("doc_id = 200").first().text == 'token = "[secret]"'


def test_secrets_without_digits_and_with_punctuation(spark):
    forest = secrets.train_secret_forest(spark, secrets.starter_findings())
    # All of these keys and passwords are made up.
    hidden = {'password = "{}"': "p@ss!w0rd#9", "api_key={}": "QzXvKpLmWtRbNcJd", "token: {} ": "KQZXWVJHGFPTBNMRLDSC", "passwd='{}' surpass": "pa$s7"}
    plain = ["The responsibility for international configuration", "password = None", "class HttpServerConfig", "token: the next word"]
    rows = [*(k.format(v) for k, v in hidden.items()), *plain]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = [r.text for r in secrets.redact_secrets(docs, forest).orderBy("doc_id").collect()]
    assert clean == [*(k.format("[secret]") for k in hidden), *plain]


def test_whole_secrets_of_many_kinds(spark):
    forest = secrets.train_secret_forest(spark, secrets.starter_findings())
    rng = np.random.default_rng(77)
    draw = lambda alphabet, size: "".join(rng.choice(list(alphabet), size))
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    mixed = upper + upper.lower() + digits
    # All of these secrets are made up, and so is what looks like one.
    block = lambda: "\n".join(draw(mixed + "+/", 64) for _ in range(4))
    hidden = {
        "see {} for the session": lambda: f"eyJhbGciOiJIUzI1NiJ9.eyJ{draw(mixed, 60)}.{draw(mixed + '-_', 43)}",
        "my file\n{}\nends here": lambda: f"-----BEGIN RSA PRIVATE KEY-----\n{block()}\n-----END RSA PRIVATE KEY-----",
        "connect to postgres://app:{}@db.internal:5432/main now": lambda: draw(mixed, 12),
        "we used {} in the script": lambda: "AKIA" + draw(upper + digits, 16),
        "and then {} came up": lambda: draw(mixed + "/+", 40),
        "password: {}": lambda: draw(digits, 6), "DB_PASSWORD={}": lambda: draw(mixed, 14), '"client_secret": "{}"': lambda: draw(mixed, 32),
    }
    plain = {
        "commit {} fixed it": lambda: draw("0123456789abcdef", 40), "request id {} failed": lambda: "-".join(draw("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
        "look in /usr/local/lib/{}/index.html": lambda: "module" + draw(digits, 3), "release version-{} is out": lambda: ".".join(draw(digits, 2)),
        "call {} for help": lambda: draw(digits, 9), "max_tokens: {}": lambda: draw(digits, 4),
    }
    rows = [(form.format(make()), form.format("[secret]") if form in hidden else None, form) for form, make in (hidden | plain).items() for _ in range(40)]
    docs = spark.createDataFrame([(i, r[0], "x", 1) for i, r in enumerate(rows)], "doc_id long, text string, secrets string, `row` int")
    right = dict.fromkeys(hidden | plain, 0)
    for row in secrets.redact_secrets(docs, forest).collect():
        text, masked, form = rows[row.doc_id]
        right[form] += row.text == (masked or text) and row.secrets == "x"
    assert {form: n for form, n in right.items() if n < (40 if form in plain else 36)} == {}
