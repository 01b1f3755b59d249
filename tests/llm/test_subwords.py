"""Subword ids by pieces of texts."""

import random

import pytest

from arenalytics.llm import subwords

# Characters made up for the test, among them every kind of white space and what may stand beside it.
PARTS = [
    *"absé×жя中の한न'.?_—“1½٣", "re", "LL", "'s", " '", "the", " word", "😀", "é", "\0", "\x7f", "<|endoftext|>",
    *" \n\t\r\v\x1c\x85\xa0 ᠎    　", " ", "  ", "\n",
]


@pytest.mark.parametrize("name", [subwords.VOCABULARY_FILE, subwords.RANK_FILE])
def test_pieces_give_the_ids_of_whole_texts(name):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(20_000)]
    encoder = subwords.SubwordEncoder(subwords.vocabulary_path(name))
    wanted = encoder._encode_texts(texts)
    ids, lengths = encoder.encode(texts)
    ends = lengths.cumsum()
    assert [ids[end - n : end].tolist() for end, n in zip(ends, lengths)] == wanted


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = subwords.SubwordEncoder(subwords.vocabulary_path())
    encode, seen = encoder._encode_texts, []
    encoder._encode_texts = lambda texts: seen.extend(texts) or encode(texts)
    encoder.encode(["A harbour, a harbour.\nThe harbour; (harbour) harbour!", "Old harbour?"])
    assert "".join(seen).count(" harbour") == 1


def test_tokenizer_gets_new_words_in_bounded_portions():
    encoder = subwords.SubwordEncoder(subwords.vocabulary_path())
    encode, given = encoder._encode_texts, []
    encoder._encode_texts = lambda texts: given.append(sum(map(len, texts))) or encode(texts)
    text = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(17_000))
    ids, lengths = encoder.encode([text, text])
    assert lengths.tolist() == [len(ids) // 2] * 2 and ids[: lengths[0]].tolist() == encode([text])[0]
    assert max(given) < 0.7 * len(text)


def test_tasks_of_a_worker_share_what_they_learned():
    path = subwords.vocabulary_path(subwords.RANK_FILE)
    subwords.worker_encoder(path).encode(["one two"])
    encoder = subwords.worker_encoder(path)
    encoder._encode_texts = None
    assert encoder.encode([" two"])[1].tolist() == [1]
    subwords.worker_encoder.cache_clear()
