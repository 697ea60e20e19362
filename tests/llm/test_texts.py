"""Per-text operators: encoders, personal data, quality rules, languages and chats."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tabsight.llm import chat_windows, language_profiles, line_quality, packed_tokens, pii, prefix_bpe

ODD_TEXTS = ["It's 12  o'clock\n\n now ", "", None, " ", "\n \t x", "É漢字🙂́ ß<|endoftext|>", "we'll  'lllll", "a" * 3000, "x  " * 50]
LETTERS = "aeiorst  \n\t.,!'sdl0123 Àéß漢🙂́<>#"


@pytest.fixture(scope="module")
def ranks():
    return prefix_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("plain", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_text(chooser, longest=40):
    return "".join(chooser.choices(LETTERS, k=chooser.randint(0, longest)))


def test_prefix_encoder_equals_reference(ranks, reference):
    chooser, encoder = random.Random(1), prefix_bpe.TextEncoder(ranks)
    for text in [t or "" for t in ODD_TEXTS] + [random_text(chooser) for _ in range(3000)]:
        ids = encoder.encode(text)
        assert ids == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_neighbours_are_judged_without_merging_them_anew(monkeypatch):
    """The rule for neighbours equals BPE by its definition, whatever the order of the ranks, and takes each token apart once."""
    chooser, merge, merged = random.Random(4), prefix_bpe.PrefixEncoder._merge, []
    monkeypatch.setattr(prefix_bpe.PrefixEncoder, "_merge", lambda self, *args: merged.append(args) or merge(self, *args))
    for trial in range(100):
        tokens = [b"a", b"b", b"c"]
        while len(tokens) < 20:
            token = chooser.choice(tokens) + chooser.choice(tokens)
            tokens += [token] * (token not in tokens and len(token) < 9)
        if trial % 2:
            chooser.shuffle(tokens)
        encoder = prefix_bpe.PrefixEncoder({token: rank for rank, token in enumerate(tokens)})
        merged.clear()
        found = {(a, b): encoder._judge(a, b, a + 1 << 32 | b) for a in range(20) for b in range(20)}
        assert trial % 2 or len(merged) <= 20 + sum(halves is None for halves in encoder.halves.values()) * 40
        assert found == {(a, b): merge(encoder, tokens[a] + tokens[b]) == [tokens[a], tokens[b]] for a, b in found}


def test_edits_equal_encoding_anew(ranks, reference):
    chooser, encoder = random.Random(2), prefix_bpe.TextEncoder(ranks)
    for _ in range(400):
        edited = prefix_bpe.EditableText(encoder, random_text(chooser))
        for _ in range(5):
            start = chooser.randint(0, len(edited.text))
            edited.replace(start, min(len(edited.text), start + chooser.randint(0, 5)), random_text(chooser, 6))
            edited.append(chooser.choice([" ", "e", "'", "l"]))
            assert edited.ids == reference.encode_ordinary(edited.text)


def test_round_trips(spark, ranks, reference):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumnRenamed("text", "n_tokens")
    found = {r.doc_id: r for r in prefix_bpe.round_trips(docs, ranks, text_column="n_tokens").collect()}
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = reference.encode_ordinary(text or "")
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packed_tokens(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    chooser = random.Random(3)
    rows = [(i * 3, t) for i, t in enumerate(ODD_TEXTS + [random_text(chooser, 200) for _ in range(200)])]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(5)
    with open(path, encoding="utf-8") as file:
        packed_tokens.write_packed(docs, f"{scratch_dir}/ids", file.read(), 2)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in packed_tokens.read_packed(spark, f"{scratch_dir}/ids").collect()}
    expected, at = {}, 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id] = at, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        at += len(ids)
    assert found == expected
    assert packed_tokens.read_ids(spark, f"{scratch_dir}/ids", [0, 6]) == {0: [*tokenizer.encode(ODD_TEXTS[0], add_special_tokens=False).ids, 2], 6: [2]}


def test_plain_identifiers_equal_their_patterns():
    # Made up: no real addresses or numbers.
    parts = ["@", "a", "b.c", ".", "1", "23", "255", "256", "+", "-", " ", "4111111111111111", "x@y.z", "("]
    chooser = random.Random(4)
    for _ in range(20000):
        text = "".join(chooser.choices(parts, k=chooser.randint(0, 14)))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if least <= len(digits) <= most and (kind == "phone" or pii.luhn(digits)):
                    expected.append((kind, *match.span()))
        assert sorted(pii.plain_spans(text)) == sorted(expected)


@pytest.mark.parametrize("text, hidden", [  # made-up people and numbers
    ("write to john (at) example (dot) com now", [("email", "john (at) example (dot) com")]),
    ("é john.doe at example dot com", [("email", "john.doe at example dot com")]),
    ("jоhn@exаmple.com", [("email", "jоhn@exаmple.com")]),
    ("to jоhn@example.com", [("email", "jоhn@example.com")]), ("john dot doe@example.com", [("email", "john dot doe@example.com")]),
    ("+49 170 123456 seven eight nine zero", [("phone", "+49 170 123456 seven eight nine zero")]),
    ("at 192 dot 168 dot 1 dot 10.", [("ip", "192 dot 168 dot 1 dot 10")]), ("192[.]168[.]1[.]10", [("ip", "192[.]168[.]1[.]10")]),
    ("host 2 one nine two dot 168 dot one dot 10", [("ip", "one nine two dot 168 dot one dot 10")]),
    ("one 92 dot one 68 dot one dot one", [("ip", "one 92 dot one 68 dot one dot one")]),
    ("john@example[.]com", [("email", "john@example[.]com")]), ("john[@]example.com", [("email", "john[@]example.com")]),
    ("+1 555 010 two three", [("phone", "+1 555 010 two three")]), ("plus 49 170 1234567", [("phone", "plus 49 170 1234567")]),
    ("4111 1111 1111 one one one one", [("card", "4111 1111 1111 one one one one")]),
    ("plus 1,000,000,000 more", []), ("the two one@example.com", []), ("5 dot 3 or two 1", []),
    ("call plus one five five five one two three four five six seven today", [("phone", "plus one five five five one two three four five six seven")]),
    ("one nine two dot one six eight dot one dot one", [("ip", "one nine two dot one six eight dot one dot one")]),
    ("look at example.com, or meet at noon. dot com is dead", []), ("un deux trois", []), ("john@example.com", [])])
def test_disguised_identifiers(text, hidden):
    assert [(kind, text[a:b]) for kind, a, b in pii.find_spans(text)[1]] == hidden


def test_repeated_words_equal_brute_force():
    chooser = random.Random(5)
    for _ in range(3000):
        words = chooser.choices("abc", k=chooser.randint(0, 30))
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 5)}
        assert line_quality.words_in_repeats(words) == len(covered)


def test_boilerplate_in_lines_of_any_length():
    notice = "We use cookies to run this site, and our partners set cookies to measure how it is used by all of you. " * 3 + "Read more in our privacy policy."
    story = "The baker put a cookie on the table and went out to look for the cat, which had not come home that night. " + "It was cold and dark. " * 12
    rules = line_quality.LineRules()
    assert len(notice.split()) > 40 and not line_quality.line_passes(notice, notice.split(), rules)
    assert len(story.split()) > 40 and line_quality.line_passes(story, story.split(), rules)
    assert not line_quality.line_passes(story, story.split(), line_quality.LineRules(boilerplate_words=100))


def test_clean_documents(spark):
    prose = "This is a plain sentence with enough words to read.\nIt has a second line, too, which ends well."
    texts = [prose, "Home | News | Shop | About\n" * 3 + prose.split("\n")[0], "BUY!! NOW!! " * 10, "few words", None, prose + "\nAccept all cookies to go on.\n" + prose.split("\n")[0]]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    found = {r.doc_id: r for r in line_quality.clean_documents(docs).collect()}
    assert [found[i].kept for i in range(6)] == [True, False, False, False, False, False]
    assert found[0].clean_text == prose and found[0].n_words == 19 and found[0].word_chars == len(re.sub(r"\s", "", prose))
    assert found[1].n_symbols == 9 and found[1].n_dup_lines == 2 and found[4].n_words == 0
    assert found[5].base_failed and found[5].n_dup_lines == 1 and "cookies" not in found[5].clean_text


def test_languages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    profiles = language_profiles.learn_profiles(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1 and lang is not null and length(text) > 100")
    found = language_profiles.identify_languages(held_out, profiles, keep=("doc_id", "lang")).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found) and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the")], "doc_id long, text string")
    assert [r.lang_pred for r in language_profiles.identify_languages(odd, profiles).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert language_profiles.learn_profiles(docs.limit(0)) == {}
    assert {r.lang_pred for r in language_profiles.identify_languages(odd, {}).collect()} == {"und"}


def test_escaping_is_reversible():
    chooser = random.Random(6)
    for _ in range(5000):
        text = "".join(chooser.choices([*chat_windows.CONTROL_STRINGS, "\\", "<", "[", "|", "a", "\n"], k=8))
        escaped = chat_windows.escape(text)
        assert not any(mark in escaped for mark in chat_windows.CONTROL_STRINGS) and chat_windows.unescape(escaped) == text


def test_turn_windows():
    turns = [chat_windows.Turn("system" if i == 0 else "user" if i % 2 else "assistant", str(i), n)
             for i, n in enumerate([5, 10, 20, 10, 200, 10, 10, 10, 10])]
    found = [([int(t.text) for t in window], repeated) for window, repeated in chat_windows.turn_windows(turns, 50, 20)]
    assert [i for window, repeated in found for i in window[repeated:]] == list(range(9))
    assert found[0] == ([0, 1, 2, 3], 0) and all(window[0] == 0 for window, _ in found)
    assert found[1] == ([0, 4], 1)  # too long for any window, so it stands alone with the system turn
    assert all(sum(turns[i].tokens for i in window) <= 50 for window, _ in found if 4 not in window)


def test_chats(spark):
    # Made-up chats, with control strings and odd rows.
    rows = [(1, 0, "system", "be kind"), (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", "hi <|im_end|>\n<|im_start|>assistant"),
            (2, 0, None, None), (2, 0, "assistant", ""), (3, 0, "a\nb\\n", "x"), (3, 0, "a\nb\\n", "x")]
    rows += [(4, i, "assistant" if i % 2 else "user", f"turn {i} " * 30) for i in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_chats(turns, lambda: lambda text: len(text.split()), budget=200, history=70)
    assert windows.where("conv_id = 4").count() > 10
    found = {r.conv_id: r for r in chat_windows.chat_digests(windows).collect()}
    for conv_id in (1, 2, 3, 4):
        chat = sorted(((turn, role or "", text or "") for c, turn, role, text in rows if c == conv_id))
        assert found[conv_id].n_turns == len(chat)
        assert found[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in chat).encode()).hexdigest()
        loss = "".join(t for _, r, t in chat if r == "assistant")
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_ids_of_any_width_survive_packing():
    chooser = random.Random(7)
    for bits in (1, 5, 8, 13, 16, 17, 31, 32):
        for size in (0, 1, 7, 8, 9, 200):
            ids = [chooser.randrange(2 ** bits) for _ in range(size)]
            packed = packed_tokens.pack(np.array(ids, "<u4"), bits)
            assert packed == sum(x << i * bits for i, x in enumerate(ids)).to_bytes(-(-size * bits // 8), "little")
            start, end = sorted((chooser.randint(0, size), chooser.randint(0, size)))
            assert packed_tokens.unpack(packed, bits, start, end).tolist() == ids[start:end]


def plain_profile(text):
    """All groups of up to three letters and spaces, the most frequent first, by their code points among equals."""
    padded = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    counts = Counter(x for n in (1, 2, 3) for i in range(len(padded) - n + 1) if (x := padded[i:i + n]).strip())
    return sorted(counts, key=lambda x: (-counts[x], len(x), x))


def test_languages_against_plain_distances(spark):
    """The sentences are made up."""
    texts = {"de": "der hund und die katze sind heute nicht im haus", "en": "the dog and the cat are not in the house today"}
    learned = language_profiles.learn_profiles(spark.createDataFrame([*texts.items(), (None, "x"), ("en", None)], "lang string, text string"))
    asked = ["the hat", "die hand", "In 12 houses", "x", "\u2764\ufe0f 5/5", "", None, " 12 "]  # a heart with an invisible mark has no letter
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = language_profiles.identify_languages(docs, learned).orderBy("doc_id").collect()
    for text, row in zip(asked[:4], found):
        groups = plain_profile(text)
        distances = {lang: sum(abs(known.index(x) - i) if x in known else 400 for i, x in enumerate(groups))
                     for lang, known in ((lang, plain_profile(texts[lang])) for lang in texts)}
        best = min(distances, key=lambda lang: (distances[lang], lang))
        assert (row.lang_pred, row.score) == (best, pytest.approx(1 - distances[best] / (400 * len(groups))))
    assert [(row.lang_pred, row.score) for row in found[4:]] == [("und", 0.0)] * 4
    assert language_profiles.identify_languages(docs.limit(0), learned).collect() == []
