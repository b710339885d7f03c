"""Operators on texts against brute-force versions and exact round trips."""

import collections
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwise.llm import near_copies, packing, packing_plan, repeats, secrets, shards, token_files, tokens
from clickwise.llm.corpus import table
from clickwise.llm.words import text_bytes

WORD = r"[^\x20\x09-\x0D]+"


def _varied(seed, n=40):
    """Made-up texts that share passages, with some near and exact copies."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choices("abcdefghijklmnop", k=70)) for _ in range(3)]
    texts = []
    for _ in range(n):
        own = [rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(rng.randrange(5, 150))]
        at = rng.randrange(len(own))
        texts.append(" ".join(own[:at] + [rng.choice(passages)[:rng.randrange(40, 140)]] + own[at:]))
        if rng.random() < 0.4:
            copy = rng.choice(texts).split(" ")
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append("\n".join(copy))
    return texts


def test_repeats_are_removed_exactly(documents, odd_texts):
    texts = _varied(1) + odd_texts
    words = [re.findall(WORD, t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for row in repeats.remove_repeats(documents(texts)).collect():
        w = words[row.doc_id]
        gone = {p for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < row.doc_id for p in range(k, k + 50)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_only_single_numbers_are_sent_to_every_task(documents, monkeypatch):
    sent = []
    monkeypatch.setattr(repeats, "sent_if_small", lambda df: sent.append(df.schema) or df)
    repeats.remove_repeats(documents(_varied(1)))
    assert sent and not [f.name for schema in sent for f in schema if f.dataType.typeName() == "array"]


def test_cover_reaches_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


@pytest.mark.parametrize("frequent", [32, 2])  # with 2, documents of shared words index combinations
def test_near_copies_find_every_link(documents, odd_texts, monkeypatch, frequent):
    monkeypatch.setattr(near_copies, "FREQUENT", frequent)
    texts = _varied(2) + odd_texts
    sets = []
    for t in texts:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()})
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    found = near_copies.near_copies(documents(texts), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_near_copies_send_single_numbers_and_hold_one_row_for_each_member(documents, monkeypatch):
    sent, rows, kept = [], {}, near_copies.kept

    def counted(df, name):
        found = kept(df, name)
        rows.setdefault(name, []).append(found.count())
        return found

    monkeypatch.setattr(near_copies, "FREQUENT", 2)
    monkeypatch.setattr(near_copies, "sent_if_small", lambda df: sent.append(df.schema) or df)
    monkeypatch.setattr(near_copies, "kept", counted)
    parts = [" ".join(f"{part}{k}" for k in range(8)) for part in "abcdef"]
    common = " ".join(f"common{k}" for k in range(60))
    near_copies.near_copies(documents([" ".join([common, *three]) for three in combinations(parts, 3)]), words=4, percent=85).count()
    assert all(len(schema) == 1 for schema in sent)
    assert 0 < rows["differences"][0] == rows["many"][0]


def test_credentials_equal_a_plain_search(spark, data_dir, documents):
    # Credentials made up for the test: more in one text than are added to a list at a time, some too short to count.
    rng = np.random.default_rng(5)
    parts = ["é", "\n", " and ", "password: hunter", "Api_Key='abcdefgh=='", "token=short", "AKIA" + "B7" * 6, "AKIA12", "0f" * 16, "9" * 31, "secret  =\t12345678"]
    texts = ["".join(rng.choice(parts, n)) for n in (1, 40, 255, 3000)]
    texts += [r.text for r in table(spark, data_dir + "/sf0.001", "documents").select("text").collect()]
    expected = {}
    for i, text in enumerate(texts):
        found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text or "") if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        expected[i] = sorted(found)
    assert len(expected[3]) > 1000
    assert {r.doc_id: [tuple(s) for s in r.base] for r in secrets.find_secrets(documents(texts)).collect()} == expected


def test_secrets_are_found_and_linked(documents):
    # Made-up credentials, none of them real.
    key, weak = "AKIA" + "ABCD1234" * 2, "aB3/" * 10
    texts = [
        f"é password = 'hunter2hunter2' and token: abc {'0f' * 20} end", f"{key} then {weak} at db.example.com:5432", f"alone {weak} db.example.com:5432",
        f"{key} {'far ' * 200}{weak}", None, "", "AKIASHORT",
    ]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(texts)).select("doc_id", secrets.written(F.col("base")).alias("b"), secrets.written(F.col("linked")).alias("l")).collect()}
    at = texts[0].index("0f0f")
    assert rows[0].b == f"assign:2:28,hex:{at}:{at + 40}"
    assert (rows[1].b, rows[1].l) == ("access:0:20", "key:26:66,endpoint:70:89")
    assert [(rows[i].b, rows[i].l) for i in (2, 3, 4, 5, 6)] == [("", ""), ("access:0:20", ""), ("", ""), ("", ""), ("", "")]
    hidden = {r.doc_id: r.text for r in secrets.redacted(documents(texts)).collect()}
    assert hidden[1] == "[secret] then [secret] at [secret]" and hidden[2] == texts[2] and hidden[4] is None
    assert hidden[0] == "é [secret]' and token: abc [secret] end"


@pytest.mark.parametrize("quote", ["", "'", '"'])
def test_keys_assigned_without_spaces_are_linked(documents, quote):
    # Made-up credentials, none of them real.
    access, key = "AKIA" + "ABCD1234" * 2, "aB3/" * 10
    text = f"AWS_ACCESS_KEY_ID={quote}{access}{quote}\nAWS_SECRET_ACCESS_KEY={quote}{key}{quote}\nHOST=db.example.com:5432"
    row = secrets.find_secrets(documents([text])).select(secrets.written(F.col("linked")).alias("linked")).first()
    at, end = text.index(key), text.index("db.")
    assert row.linked == f"key:{at}:{at + 40},endpoint:{end}:{len(text)}"
    hidden = secrets.redacted(documents([text])).first().text
    assert hidden == text.replace(access, "[secret]").replace(key, "[secret]").replace("db.example.com:5432", "[secret]")


def test_pieces_hold_all_tokens_and_fill_sequences(documents, odd_texts):
    from tokenizers import Tokenizer

    texts = _varied(3) + odd_texts + ["made-up <|endoftext|> Marker"]
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    placed = packing.place_pieces(packing.token_pieces(documents(texts), packing.tokenizer_file(), 256), 256)
    rows = placed.toPandas()
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert own["start"].tolist() == [256 * k for k in range(len(own))]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 256 * 1.02 + 2
    packed = {r.sequence_id: len(r.ids) for r in packing.sequences(placed).collect()}
    assert packed == (rows.groupby("sequence_id")["length"].sum() * 4).to_dict()


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_stretches_give_the_ids_of_whole_texts(odd_texts, monkeypatch, name):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "MOST_KNOWN", 60)
    monkeypatch.setattr(tokens, "AT_ONCE", 4)
    file = packing.tokenizer_file(name)
    texts, whole = tokens.TextTokenizer(file), Tokenizer.from_file(file)
    # Made-up texts with white space beyond ASCII, special tokens, accents before punctuation and contractions.
    more = ["a  b \n c\t\td  ", "x's don't we'll 'sa b'", "\u00e9, \u00f4. \u00d7. \u00f7! \u00e0 la \u00e0  la", "a\u00a0 b\u2003  c\u3000 d \u0085 e",
            "<|endoftext|> b<|endoftext|>,c <|startoftext|>", "a\u226e b,\u0301 1,2.3 x_1 _y -- a--b", "ab|c |d| e||f g|>"]
    for part in (["one two three"], more, odd_texts, ["w3 one"]):
        for first, data, text_at in text_bytes(pa.array(part, pa.string()), 500):
            ids, sizes = texts.encode(data, text_at)
            expect = [whole.encode(t or "", add_special_tokens=False).ids + [0] for t in part[first:first + len(sizes)]]
            assert ids.tolist() == sum(expect, []) and sizes.tolist() == [len(e) for e in expect]


def test_token_files_hold_all_ids_in_order(spark, documents, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    file = packing.tokenizer_file(token_files.TOKENIZER)
    texts, whole = _varied(6) + odd_texts, Tokenizer.from_file(file)
    docs = documents(texts).withColumn("ids", F.lit(1)).withColumn("start", F.lit(1))  # names that the result has too
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None)))
    rows = token_files.write_token_files(docs, f"file://{tmp_path}/ids", file).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(texts)), 3])]
    at = 0
    for r in rows:
        text = texts[4 if r.doc_id is None else r.doc_id] or ""
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids + [0]
        at += r.n_tokens
    one = token_files.document_ids(f"file://{tmp_path}/ids", 7)
    assert one.tolist() == whole.encode(texts[7], add_special_tokens=False).ids + [0]
    assert token_files.document_ids(f"file://{tmp_path}/ids", 10**6) is None


def test_packing_plan_is_near_the_lower_bound():
    lengths = np.minimum(np.random.default_rng(5).lognormal(6.5, 1, 100_000).astype(int) + 1, 2048)
    slots, sequences = packing_plan.plan(np.bincount(lengths, minlength=2049))
    assert sequences <= 1.002 * max(lengths.sum() / 2048, (lengths > 1024).sum())


def test_shards_are_equal_and_repeatable(documents, odd_texts, tmp_path):
    texts = _varied(4) + odd_texts
    one = shards.write_shards(documents(texts), str(tmp_path / "a"), 4, seed=3, bucket_bytes=20_000).toPandas()
    two = shards.write_shards(documents(texts), str(tmp_path / "b"), 4, seed=3, bucket_bytes=20_000).toPandas()
    assert {i: t for i, t in zip(one["doc_id"], one["text"])} == dict(enumerate(texts))
    sizes = one.groupby("shard")["slot"].apply(lambda s: sorted(s) == list(range(len(s))) and len(s))
    assert all(sizes) and sizes.max() - sizes.min() <= 1
    place = lambda df: df.set_index("doc_id")[["shard", "slot"]].sort_index().to_numpy().tolist()
    assert place(one) == place(two) and one.sort_values(["shard", "slot"])["doc_id"].tolist() != list(range(len(texts)))


def test_empty_tables(documents, tmp_path):
    none = documents(["x"]).where("false")
    assert repeats.remove_repeats(none).count() == near_copies.near_copies(none).count() == secrets.find_secrets(none).count() == 0
    assert token_files.write_token_files(none, f"file://{tmp_path}/ids", packing.tokenizer_file(token_files.TOKENIZER)).count() == 0
    assert packing.pack(none, packing.tokenizer_file()).count() == shards.write_shards(none, str(tmp_path / "s")).count() == 0
