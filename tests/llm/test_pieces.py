import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from saltmarsh.llm import merges, pieces
from tests.llm.corpus import frame, odd_rows, words

MODEL = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
PARTS = ["a", "b", "the", "ing", "  ", " ", " ", "\n", "\t", "▁", "é", "é", "́", "🧿", "中", "\0", "½", "ﬁ", "Ａ"]
PARTS += ["x" * 100, "​", "\xa0", "�", "<s>", "</s>", "<0x0A>", "1", "23", "\r\n"]


def texts(n):
    """Made-up strings of letters, spaces, marks and markup that looks like pieces."""
    rng = random.Random(8)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(n)] + [words(2000, 3)]


def models():
    """The model as it is, with a compiled map of Unicode forms, and with extra spaces removed as well."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(MODEL.read_bytes())
    yield proto.SerializeToString(), texts(400)
    forms = sentencepiece_model_pb2.ModelProto()
    forms.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    proto.normalizer_spec.precompiled_charsmap = forms.normalizer_spec.precompiled_charsmap
    yield proto.SerializeToString(), texts(400)
    proto.normalizer_spec.remove_extra_whitespaces = True
    yield proto.SerializeToString(), [t.rstrip() + "a" for t in texts(400)]


def test_ids_spans_and_decoded_text_equal_the_library():
    for model, samples in models():
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        own = pieces.PieceModel(model)
        for text, (ids, starts, ends) in zip(samples, own.encode(samples)):
            expected = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
            assert list(zip(ids.tolist(), starts.tolist(), ends.tolist())) == expected, text
            assert own.decode(ids) == library.decode(ids.tolist()), text


def test_rows_of_a_table(spark):
    docs = odd_rows()
    library = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    found = pieces.encode_texts(frame(spark, docs), str(MODEL)).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(d[0] for d in docs)
    known = {d[0]: d[1] or "" for d in docs}
    for row in found:
        text = known[row["doc_id"]]
        assert row["ids"] == library.encode(text, add_eos=True)
        assert row["decoded"] == text and row["ends"][-1] == len(text.encode())
    assert pieces.encode_texts(frame(spark, []), str(MODEL)).count() == 0


def test_digests_of_documents(spark, tmp_path):
    frame(spark).write.parquet(str(tmp_path / "documents.parquet"))
    library = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    known = {d[0]: d[1] or "" for d in odd_rows()}
    for row in pieces.encode_documents(spark, str(tmp_path)).collect():
        ids = library.encode(known[row["doc_id"]], add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_other_models_are_refused():
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(MODEL.read_bytes())
    proto.trainer_spec.model_type = 1
    with pytest.raises(ValueError):
        pieces.PieceModel(proto.SerializeToString())


def merged_by_hand(word, rules):
    """Join the pair of lowest rank, leftmost first, one at a time."""
    word = list(word)
    while True:
        known = [(rules[p][0], i) for i, p in enumerate(zip(word, word[1:])) if p in rules]
        if not known:
            return word
        i = min(known)[1]
        word[i : i + 2] = [rules[word[i], word[i + 1]][1]]


def test_merges_of_words_of_any_length():
    rng = random.Random(1)
    rules, symbols = {}, list(range(4))
    for rank in range(60):
        pair = rng.choice(symbols), rng.choice(symbols)
        if pair not in rules:
            # Some pairs share a rank.
            rules[pair] = rank // 2, len(symbols)
            symbols.append(len(symbols))
    table = merges.Merges(*np.array([(a, b, new, rank) for (a, b), (rank, new) in rules.items()]).T)
    cut = [[rng.randrange(4) for _ in range(rng.choice([1, 2, 3, 7, 30, 64, 65, 200]))] for _ in range(300)]
    found = table.words(np.concatenate(cut), np.array([len(w) for w in cut]))
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [merged_by_hand(w, rules) for w in cut]
