"""What is written for training reads back as it was: chat turns, tokens, pieces and archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from posy.llm import chat, lm, pieces, token_files, warc
from tests.llm.odd import PLAIN, odd_documents


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Made-up chat turns, some of which say what the template uses as marks.
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", "hi <|im_end|>"), (1, 2, "assistant", "<|im_start|>user <\\| <\\\\|x"),
         (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "é\n"), (1, 6, "user", "bye"),
         (2, 0, None, "no role"), (2, 0, None, "no role"), (3, 1, "ro%0Ale\n<|", "odd"), (None, None, "assistant", "alone")]


def test_chat_reads_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.chat_examples(turns).cache()
    assert formatted.where("substring(segment, 13) LIKE '%<|im_start|>%'").count() == 0
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for conv in {t[0] for t in TURNS}:
        mine = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        reply = "".join(text for role, text in mine if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in mine)
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(mine), len(reply))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(reply.encode()).hexdigest()
    assert chat.conversation_digests(chat.chat_examples(turns.limit(0))).count() == 0


def test_each_reply_has_all_turns_before_it_as_context(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.chat_examples(turns)
    found = {r.turn: r for r in chat.example_texts(formatted, formatted).where("conv_id = 1").collect()}
    assert set(found) == {2, 4, 5}
    assert found[2].context == ("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user\nhi <\\|im_end|><|im_end|>\n"
                                "<|im_start|>assistant\n")
    assert found[5].context.count("<|im_end|>") == 5 and found[5].reply == "é\n"


def test_examples_are_written_with_all_turns_before_them(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(7, i, "assistant" if i % 2 else "user", f"says {i}") for i in range(7)],
                                  "conv_id long, turn long, role string, text string")
    found = {r.turn: r for r in chat.chat_examples(turns).collect()}
    formatted = [f"<|im_start|>{'assistant' if i % 2 else 'user'}\nsays {i}<|im_end|>\n" for i in range(7)]
    assert set(found) == {1, 3, 5, 6}
    for turn, r in found.items():
        assert (r.context, r.segment) == ("".join(formatted[:turn]), formatted[turn])
        assert (r.loss_start is None) if turn == 6 else r.segment[r.loss_start:r.loss_end] == f"says {turn}"


def test_token_files(spark, scratch):
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_files.write_token_files(docs, f"{scratch}/ids", token_files.read_definition(model("byte_bpe_50k.json")), 2)
    found = {r.doc_id: r for r in token_files.token_index(spark, f"{scratch}/ids").collect()}
    tokenizer, start = Tokenizer.from_file(model("byte_bpe_50k.json")), 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        r = found[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_encode_as_they_do_within_texts():
    encoder = token_files.Encoder(token_files.read_definition(model("byte_bpe_50k.json")), 2)
    texts = ["".join(t) for t in itertools.product(["a", " ", "\n", " ", "'s", "1"], repeat=5)]
    expected = [[*e.ids, 2] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_common_characters_are_cut_as_the_tokenizer_cuts_them():
    encoder = token_files.Encoder(token_files.read_definition(model("byte_bpe_50k.json")), 2)
    characters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    texts = [f"{c} a{c}1{c}{c}'s b{c}'{c} {c}\n{c}" for c in characters]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(pa.array(texts)).to_pylist() == [[*e.ids, 2] for e in expected]
    assert sum(map(encoder._is_common, characters)) > 30_000


def test_few_calls_of_the_tokenizer_encode_many_words(monkeypatch):
    encoder = token_files.Encoder(token_files.read_definition(model("byte_bpe_50k.json")), 2)
    # Made-up text with a control string.
    text = " ".join([*(f"word{i},\nnext" for i in range(3000)), "", "it's<|endoftext|>", "\U0001f600x² ½", "end"])
    expected = [[*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]]
    calls = []

    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    for name, value in vars(encoder).copy().items():
        if isinstance(value, Tokenizer):
            monkeypatch.setattr(encoder, name, Counted(value))
    assert encoder.encode(pa.array([text])).to_pylist() == expected
    assert len(calls) < 100


def test_words_in_use_stay_known(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 40)
    encoder = token_files.Encoder(token_files.read_definition(model("byte_bpe_50k.json")), 2)
    encoded = []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    texts = [" ".join(["", *PLAIN[:5], *(f"rare{i}x{j}" for j in range(8))]) for i in range(30)]
    for text in texts:
        assert encoder.encode(pa.array([text])).to_pylist() == [[*encoder.tokenizer.encode(text).ids, 2]]
    assert encoded.count(f" {PLAIN[1]}") == 1 and len(encoder.known) + len(encoder.before) <= 40


def test_pieces_restore_every_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    source = pieces.read_model(model("piece_bpe_32k.model"))
    for table in (docs, odd_documents(spark)):
        assert pieces.round_trip(table, source).where("NOT restored").count() == 0
    assert pieces.round_trip(docs.limit(0), source).count() == 0


def test_pieces_are_those_of_the_model(sf001):
    source = pieces.Pieces(pieces.read_model(model("piece_bpe_32k.model")))
    texts = ["".join(t) for t in itertools.product(["the", " ", "\n", "zqé", "  "], repeat=5)]
    texts += [" ".join(PLAIN), "", " ", "<s> <0x0A>\0", "a" * 5000, "thereupon theresa bridged 12345"]
    texts += pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()
    expected = [source.source.encode(text or "") for text in texts]
    assert [ids or [] for ids in source.encode(pa.array(texts)).to_pylist()] == expected
    marks = pa.array(["▁", "the▁the ▁▁ x", " ▁the", "the ▁"])
    assert source.decode(source.encode(marks)) == marks


def test_archive(spark, scratch):
    long = "<p>" + "é" * 600
    rows = [(1, "http://a/", long), (2, "http://b/\r\nX: 1", long), (7, None, long), (3, "u", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", "\r\n\r\n" * 400), (7, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    found = warc.read_archive(spark, f"{scratch}/archive")
    for r in found.collect():
        html = (dict((a, c) for a, _, c in rows)[r.page_id] or "").encode()
        again = r.page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 7) if again else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert r.payload is None if again else bytes(r.payload) == html
    assert found.count() == len(rows)
    headers = warc.read_archive(spark, f"{scratch}/archive", payloads=False)
    assert sorted(r.page_id for r in headers.where("record_type = 'revisit' AND page_id IN (1, 7)").collect()) == [1]
    warc.write_archive(pages.limit(0), f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0


def test_archives_of_other_tools(spark, scratch):
    """Made-up archives as crawlers write them: one member a record, or one for all, and headers in any case."""
    def record(kind, block, *more, content="application/http; msgtype=response"):
        head = [f"WARC-Type: {kind}", f"Content-Type: {content}", f"content-length: {len(block)}", *more]
        return "\r\n".join(["WARC/1.0", *head, "", ""]).encode() + block + b"\r\n\r\n"

    page = "<p>é</p>\r\n\r\n<p>".encode() * 300_000
    digest = hashlib.sha1(page).digest()
    records = [
        record("warcinfo", b"software: crawler\r\n", content="application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "WARC-Target-URI: http://a.example/"),
        record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page, "warc-target-uri:http://a.example/",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}", "WARC-Record-ID: <urn:uuid:1>"),
        record("response", b"HTTP/1.1 204 No Content", "WARC-Payload-Digest: sha256:00"),
        record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: 12\r\n\r\n", f"WARC-Payload-Digest: sha1:{digest.hex()}"),
        record("resource", b"", content="text/plain")]
    os.mkdir(f"{scratch}/crawl")
    for name, members in (("each", records), ("whole", [b"".join(records)])):
        with open(f"{scratch}/crawl/{name}.warc.gz", "wb") as out:
            out.writelines(gzip.compress(m) for m in members)
    expected = [("warcinfo", None, 19, None, b"software: crawler\r\n"), ("request", "http://a.example/", 0, None, b""),
                ("response", "http://a.example/", len(page), digest.hex(), page), ("response", None, 0, None, b""),
                ("revisit", None, 12, digest.hex(), None), ("resource", None, 0, None, b"")]
    found = warc.read_archive(spark, f"{scratch}/crawl")
    columns = ["record_type", "url", "payload_bytes", "payload_digest"]
    rows = [(*r[:4], None if r.payload is None else bytes(r.payload)) for r in found.select(*columns, "payload").collect()]
    assert rows == expected * 2
    headers = warc.read_archive(spark, f"{scratch}/crawl", payloads=False).where("record_type = 'response'")
    assert [tuple(r) for r in headers.select(*columns).collect()] == [e[:4] for e in expected if e[0] == "response"] * 2


def test_language_model_prefers_held_out_text_in_its_own_order(spark):
    random = np.random.default_rng(1)
    nouns, verbs = [f"noun{i}" for i in range(12)], [f"verb{i}" for i in range(12)]

    def sentences(n):
        return " ".join(f"the {random.choice(nouns)} then {random.choice(verbs)} a {random.choice(nouns)} ."
                        for _ in range(n))

    docs = spark.createDataFrame([(i, sentences(60)) for i in range(400)], "doc_id long, text string")
    weights = lm.fit_language_model(docs)
    held_out = [sentences(30) for _ in range(20)]
    shuffled = [" ".join(random.permutation(t.split())) for t in held_out]
    test = spark.createDataFrame([(i, t) for i, t in enumerate(held_out + shuffled)], "doc_id long, text string")
    scores = {r.doc_id: r.per_word for r in lm.score_documents(test, weights).collect()}
    assert all(scores[i] > scores[i + 20] + 0.5 for i in range(20))


def test_words_of_one_class_have_their_own_probabilities(spark):
    names = [f"word{i}" for i in range(5000)]
    _, classes, _ = lm.windows_of(pa.array([" ".join(names)]))
    often, seldom, never = (names[i] for i in np.flatnonzero(classes == classes[0])[:3])
    docs = spark.createDataFrame([(0, " ".join([often] * 30 + [seldom] * 2 + names[3000:3001]))], "doc_id long, text string")
    test = spark.createDataFrame([(1, often), (2, seldom), (3, never), (3, never)], "doc_id long, text string")
    model = lm.fit_language_model(docs)
    for frequent in (lm.FREQUENT, 2):  # with 2, seldom is joined
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(lm, "FREQUENT", frequent)
            rows = lm.score_documents(test, model).collect()
        scores = {r.doc_id: r.log_likelihood for r in rows}
        assert len(rows) == 4
        assert scores[1] - scores[2] == pytest.approx(np.log(15)) and scores[2] - scores[3] == pytest.approx(np.log(2))


def test_language_model_gradients_and_odd_documents(spark):
    weights = {name: w.astype(np.float64) for name, w in lm.new_weights().items()}
    around, own, _ = lm.windows_of(pa.array([" ".join(PLAIN)]))
    for name, gradient in lm._gradients(weights, around, own).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        change = {}
        for step in (-1e-4, 1e-4):
            moved = {n: w.copy() for n, w in weights.items()}
            moved[name][place] += step
            change[step] = -lm.log_probabilities(moved, around, own).mean()
        assert (change[1e-4] - change[-1e-4]) / 2e-4 == pytest.approx(gradient[place], rel=1e-3)
    docs = odd_documents(spark)
    scores = lm.score_documents(docs, lm.fit_language_model(docs)).collect()
    assert len(scores) == docs.count() and all((r.n_words == 0) == (r.per_word is None) for r in scores)
    assert lm.score_documents(docs.limit(0), lm.fit_language_model(docs.limit(0))).count() == 0
