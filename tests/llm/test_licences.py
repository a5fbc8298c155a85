import random
import textwrap

from cropmart.llm import licences


def brute_force(text):
    """Compare every sentence with every template."""
    found = []
    for number, line in enumerate(licences.normalised(text or "").split("\n")):
        own, scores = licences.pairs(line.split()), []
        for licence, template in licences.TEMPLATES:
            other = licences.pairs(licences.normalised(template).split())
            scores.append((2 * len(own & other) / (len(own) + len(other)), licence))
        if max(scores)[0] >= licences.LEAST:
            found.append((max(scores)[1], max(scores)[0], number))
    return found


def best_run(text):
    """The highest similarity of any run of words with any template, None below the least."""
    words, best = licences.normalised(text or "").split(), 0
    for _, template in licences.TEMPLATES:
        other = licences.pairs(licences.normalised(template).split())
        for start in range(min(len(words), 300)):
            own, shared = set(), 0
            for pair in list(zip(words[start:], words[start + 1:start + 2 + int(len(other) * 1.5)]))[
                    :int(len(other) * 1.5 + 1e-9)]:
                shared += pair in other and pair not in own
                own.add(pair)
                best = max(best, 2 * shared / (len(own) + len(other)))
    return best if best >= licences.LEAST else None


def test_finds_what_comparing_all_templates_finds(spark, sf_dir):
    docs = licences.read(spark, sf_dir, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = licences.document_licences(spark, sf_dir).collect()
    assert {r.doc_id: [tuple(n) for n in r.notices] for r in rows} == {
        i: brute_force(t) for i, t in texts.items()}
    assert sum(r.licence is not None for r in rows) > 5


def test_changed_notices_and_odd_texts(make_docs):
    # Made-up texts: notices with random words removed or added, NULL and empty texts.
    rng, texts = random.Random(2), [None, "", "\n. \n", "under the sun. " * 2000]
    for _, template in licences.TEMPLATES * 5:
        words = template.split()
        for _ in range(rng.randint(0, min(3, len(words) - 1))):
            words.insert(rng.randrange(len(words)), "new") if rng.random() < 0.5 else words.pop(
                rng.randrange(len(words)))
        texts.append("Some text.\n" + " ".join(words) + ". More text")
    rows = licences.find_licences(make_docs(texts)).collect()
    for r in rows:
        # A run inside the sentence can be closer than the whole, never less close.
        for _, similarity, number in brute_force(texts[r.doc_id]):
            assert any(n.similarity >= similarity and n.sentence == number for n in r.notices)
        assert r.similarity == best_run(texts[r.doc_id])
    assert licences.find_licences(make_docs([])).count() == 0


def test_wrapped_and_embedded_notices():
    # Made-up files: notices wrapped over comment lines and one inside a longer sentence.
    finder = licences.LicenceFinder(licences.TEMPLATES, licences.LEAST)
    for licence, template in licences.TEMPLATES:
        wrapped = "\n".join(" * " + line for line in textwrap.wrap(template, 40))
        found = finder.find(f"/* Some file\n *\n{wrapped}.\n */\nint main() {{}}")
        assert [(n[0], n[1], n[2]) for n in found] == [(licence, 1.0, 2)], template
    assert finder.find("Copyright 2020 X, released under the MIT License") == [("MIT", 1.0, 0)]


def test_large_ids_beside_a_missing_one(make_docs):
    docs = make_docs([(2**60 + 1, "Licensed under CC BY 4.0"), (None, "Licensed under CC BY 4.0"), (3, None)]).coalesce(1)
    rows = {(r.doc_id, r.licence) for r in licences.find_licences(docs).collect()}
    assert rows == {(2**60 + 1, "CC-BY-4.0"), (None, "CC-BY-4.0"), (3, None)}
