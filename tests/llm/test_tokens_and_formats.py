"""Records, mixing, packing, licenses and dialogues: round trips and brute force."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_prose import prose
from marquee.llm.checksums import crc32c
from marquee.llm.dialogues import speaker_dialogues
from marquee.llm.licenses import DISCLAIMER, compile_template, license_labels
from marquee.llm.mixing import mixed_documents, mixture, share_budget
from marquee.llm.packing import pack, packed_sequences, training_sequences
from marquee.llm.records import _digest, map_records, write_records
from marquee.llm.words import word_hash


def test_records_come_back(make_docs, tokenizer, scratch):
    from tokenizers import Tokenizer

    texts = [prose(random.Random(i), i * 7) for i in range(40)] + [None, "", "Ünïcode  ß\n"]
    files = write_records(make_docs(texts).repartition(5), f"{scratch}/token-records", tokenizer)
    got = sorted(map_records(files, _digest, "start long, n_tokens long, ids_crc32 long").collect())
    before = 0
    for i, encoded in enumerate(Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = np.array(encoded.ids + [1], "<u4")
        assert tuple(got[i]) == (i, before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_files_are_read_by_several_tasks(spark, make_docs, tokenizer, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few texts go into one file
    files = write_records(make_docs([f"word {i}" for i in range(200)]), f"{scratch}/many-files", tokenizer)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = map_records(files, _digest, "start long, n_tokens long, ids_crc32 long").withColumn("task", F.spark_partition_id())
    assert files.count() > 4 and tasks.select("task").distinct().count() > files.count() // 2


def test_damaged_record_is_an_error(make_docs, tokenizer, scratch):
    files = write_records(make_docs(["some words here"]), f"{scratch}/damaged", tokenizer)
    path = next(r.file for r in files.collect() if r.records) + ".records"
    with open(path, "r+b") as file:  # spoil one byte on purpose
        file.seek(20)
        file.write(b"\xff")
    with pytest.raises(Exception, match="damaged records"):
        map_records(files, _digest, "start long, n_tokens long, ids_crc32 long").collect()


def test_checksum_of_known_text():
    data = np.frombuffer(b"xx123456789", np.uint8)  # the checksum's published check value
    assert crc32c(data, np.array([2]), np.array([11])).tolist() == [0xE3069283]


def test_shortage_goes_to_brothers_first():
    capacity = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    assert share_budget(capacity, {}, 200) == {("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100}
    assert share_budget({("a", "x"): 10, ("b", "z"): 1000}, {("a",): 3, ("b",): 1}, 200) == {("a", "x"): 10, ("b", "z"): 190}
    assert share_budget({}, {}, 10) == {}


def test_mixture(make_docs, tokenizer):
    rng = random.Random(6)
    sources = [rng.choice(["src1", "src1", "src1", "src2", "src12", None]) for _ in range(300)]
    docs = make_docs([prose(rng, 30) for _ in range(299)] + [None], ["en"] * 300, sources)
    rows = mixture(docs, tokenizer, {("web",): 1, ("reference",): 1}, most_epochs=3).collect()
    total = sum(r.n_tokens for r in mixture(docs, tokenizer, {}, most_epochs=1, budget_share=9.0).collect())
    web = sum(r.n_tokens for r in rows if r.domain == "web")
    assert abs(web - total / 2) < 300 and abs(sum(r.n_tokens for r in rows) - total) < 600
    assert max(r.epoch for r in rows) <= 3 and len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    taken = mixed_documents(docs, tokenizer, {("web",): 1, ("reference",): 1}, most_epochs=3)
    assert sorted(r.doc_id for r in taken.collect()) == sorted(r.doc_id for r in rows) and taken.columns == docs.columns
    assert mixture(docs.limit(0), tokenizer).count() == 0
    one = mixed_documents(docs, tokenizer, {}, most_epochs=1, domain=F.lit("all"))
    assert 0 < one.count() <= 300


def test_packing(make_docs, tokenizer):
    rng = random.Random(7)
    docs = make_docs([prose(rng, rng.randint(1, 80)) for _ in range(100)] + [None, "", prose(rng, 900)])
    rows = packed_sequences(docs, tokenizer, (64, 128, 256)).collect()
    held = {}
    for r in sorted(rows, key=lambda r: (r.shard, r.bin, r.offset)):
        assert r.offset == held.get((r.shard, r.bin), 0) and r.offset + r.n_tokens <= r.capacity
        held[r.shard, r.bin] = r.offset + r.n_tokens
    for r in rows:
        assert r.capacity == min(c for c in (64, 128, 256) if c >= held[r.shard, r.bin])
    assert {r.doc_id for r in rows} == set(range(103)) and sum(r.doc_id == 102 for r in rows) > 3
    assert packed_sequences(docs.limit(0), tokenizer).count() == 0
    assert pack(np.array([60, 30, 29, 4]), [64])[0].tolist() == [0, 1, 1, 0]


def test_sequences_hold_every_token(make_docs, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(9)
    docs = make_docs([prose(rng, rng.randint(1, 80)) for _ in range(60)] + [None, "", prose(rng, 900)])
    docs = docs.union(docs.where("doc_id < 30"))  # documents taken twice
    found = {}
    for r in training_sequences(docs, tokenizer, (64, 256)).collect():
        ids = np.frombuffer(r.tokens, f"<u{r.id_bytes}")
        assert len(ids) <= r.capacity and len({p.doc_id for p in r.pieces}) == len(r.pieces)
        for p in r.pieces:
            found.setdefault(p.doc_id, []).append((p.first_token, ids[p.offset:p.offset + p.n_tokens].tolist()))
    encode = Tokenizer.from_file(tokenizer)
    for doc in docs.where("doc_id >= 30").collect():
        assert sum((ids for _, ids in sorted(found[doc.doc_id])), []) == encode.encode(doc.text or "", add_special_tokens=False).ids + [1]
    assert all(len(found[i]) == 2 * len({first for first, _ in found[i]}) for i in range(30))


def test_template_automaton():
    automaton = compile_template("this <<optional>>fine <<optional>>old<<end>><<end>> work by <<words 1-2>> is free")
    length = lambda text: automaton.longest([word_hash(w) for w in text.split()])
    assert length("this work by ann is free now") == 6 and length("this fine old work by ann lee is free") == 9
    assert not any(map(length, ["this old work by ann is free", "this work by is free", "this work by a b c is free", "this"]))


def test_license_labels(make_docs):
    texts = [None, "", "The MIT  license, the mit-license", "Released under the MIT License.", "mit", "license",
             "This work is licensed under the GNU General Public License, version 3.", "released under the mitt license"]
    got = {r.doc_id: r for r in license_labels(make_docs(texts)).collect()}
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) for i in range(4)] == [
        (0, 0, None, None), (0, 0, None, None), (6, 2, 1, 4), (5, 1, 3, 3)]
    assert [got[i].labels for i in range(8)] == ["", "", "mit", "mit,mit-notice", "", "", "gpl,gpl-3.0", ""]
    assert got[3].score == 1.0 and got[6].base_labels == "gpl"


def test_short_licenses_are_told_apart(make_docs):
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    notice = ", provided that the above copyright notice and this permission notice appear in all copies"
    rest = DISCLAIMER.replace("<<words 1-8>>", "the author")
    texts = [f"{grant}{notice}.\n{rest}.", f"{grant}.\n{rest}.", f"{grant}.", f"{grant}{notice}.\n{rest}.".replace("fee", "a fee")]
    assert {r.doc_id: r.labels for r in license_labels(make_docs(texts)).collect()} == {0: "isc", 1: "0bsd", 2: "", 3: ""}


def test_dialogues_from_every_side(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob lee", "Hello"), (1, 2, "bob lee", "Hello"),
            (1, 3, "ann", None), (2, 600, None, "late"), (2, 0, "ann", "early"), (3, None, "ann", "lost"), (4, 0, "system", "alone")]
    made = speaker_dialogues(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.speaker): r for r in made.collect()}
    assert set(got) == {(1, "ann"), (1, "bob_lee"), (2, "unknown"), (2, "ann"), (3, "ann")}
    ann = got[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=bob_lee\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    at, learned = 0, []
    for run in ann["mask"]:
        if run.learned:
            learned.append(ann.text[at:at + run.chars])
        at += run.chars
    assert at == len(ann.text) and learned == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]


def test_every_participant_gets_a_long_dialogue_whole(spark):
    rows = [(1, i, "ann" if i < 3 else "bob" if i % 2 else "cid", f"t{i}") for i in range(600)]  # made up
    made = speaker_dialogues(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for speaker in ("ann", "bob", "cid"):
        parts = sorted((r for r in made if r.speaker == speaker), key=lambda r: r.part)
        assert [r.n_messages for r in parts] == [512, 88] and "t599<" in parts[1].text
