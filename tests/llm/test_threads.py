from tripmart.llm import quotes
from tripmart.llm.quotes import reply_links, thread_roots


def test_roots_and_depths_of_long_chains_and_branches(spark):
    parents = {i: i - 1 for i in range(1, 38)} | {100: 5, 101: 100, 201: 200, 202: 200}
    expected = {}
    for reply in parents:
        root, depth = reply, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        expected[reply] = (root, depth)
    links = spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    assert {r.id: (r.root, r.depth) for r in thread_roots(links).collect()} == expected
    assert thread_roots(links.limit(0)).isEmpty()


def parents(spark, messages):
    rows = spark.createDataFrame(messages, "id long, text string").repartition(3)
    return {r.id: r.parent_id for r in reply_links(rows, "id", "text").collect()}


def test_equal_messages_are_told_apart_by_what_they_quote(spark):
    # Made-up messages of two conversations, sent in turn, in which both second messages say "ok".
    messages = [
        (1, "Shall we meet?"), (2, "Is it done?"), (3, "ok\n> Shall we meet?"), (4, "ok\n> Is it done?"),
        (5, "Where?\n> ok\n> > Shall we meet?"), (6, "Good.\n> ok\n> > Is it done?"), (7, "Why?\n> ok\n> > Lost."),
        (8, "ok\n> ok"), (9, None), (None, "ok"),
        (10, "Here.\nOn Monday Ann wrote:\n> ok\n> On Sunday Bob wrote:\n> > Shall we meet?"),
    ]
    assert parents(spark, messages) == {3: 1, 4: 2, 5: 3, 6: 4, 7: 4, 8: 4, 10: 3}
    assert parents(spark, []) == {}


def test_replies_in_copied_conversations_stay_in_their_copy(spark, monkeypatch):
    turns = ["Hello", "Hello you\n> Hello", "Bye\n> Hello you\n> > Hello"]  # made up
    messages = [(10 * copy + turn, text) for copy in range(40) for turn, text in enumerate(turns)]
    expected = {10 * copy + turn: 10 * copy + turn - 1 for copy in range(40) for turn in (1, 2)}
    for blocks in (1, 7, 256):
        monkeypatch.setattr(quotes, "BLOCKS", blocks)
        assert parents(spark, messages) == expected


def test_short_lines_count_if_one_message_wrote_them(spark, monkeypatch):
    # Made-up messages; replies quote single lines of longer ones.
    messages = [
        (1, "Dear all,\nlunch is at noon.\nAnn"), (2, "Dear all,\nthe printer is broken.\nBob"),
        (3, "Fine!\n> lunch is at noon."), (4, "Who?\n> Dear all,"), (5, "Again?\n> Dear all,\n> the printer is broken."),
        (6, "Yes.\nSince today.\n> Again?"), (7, "Oh.\n> Since today.\n> > Again?"), (8, "Yes.\nSince today.\n> Fine!"),
        (9, "No.\n> Since today.\n> > Again?"), (10, "So?\n> Since today."),
    ]
    for blocks in (1, 256):
        monkeypatch.setattr(quotes, "BLOCKS", blocks)
        assert parents(spark, messages) == {3: 1, 5: 2, 6: 5, 7: 6, 8: 3, 9: 6}


def test_replies_nested_deeper_than_mail_usually_is(spark):
    # Made up for the test: every message quotes all before it, each one level deeper.
    said = [f"This is message number {i} of a long conversation about bridges." for i in range(13)]
    messages = [(i, "\n".join("> " * depth + said[i - depth] for depth in range(i + 1)), "kept") for i in range(13)]
    messages += [(20, "> " * 13 + said[0], "kept"), (21, ">" * 5000 + " x", "kept")]
    found = quotes.build_conversations(spark.createDataFrame(messages, "message_id long, text string, root string"))
    links = {r.message_id: (r.thread_id, r.parent_id, r.depth, r.root) for r in found.collect()}
    assert links == {i: (0, i - 1 if i else None, i, "kept") for i in range(13)} | {20: (0, 0, 1, "kept"), 21: (21, None, 0, "kept")}
