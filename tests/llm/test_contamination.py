"""Benchmark questions in documents: copied, with other values, and look-alikes."""

from pagetally.llm.contamination import clean_documents, contaminated

QUESTION = "Each morning Maria buys 12 apples and gives 5 apples to Peter before she walks 3 km home, so how many apples does Maria still carry?"


def test_copied_and_reworded_questions_are_found(spark):
    docs = [
        (1, f"Some text before it. {QUESTION} And after."),
        (2, QUESTION.replace("Maria", "Elena").replace("12", "40").replace("Peter", "Oscar").replace("3 km", "9 miles")),
        (3, QUESTION.replace("Maria buys", "Elena buys")),  # one of two equal names changed: not the same question
        (4, "Each morning Maria buys 12 apples and goes home."),
        (5, QUESTION.upper()),
        (6, None),
    ]
    got = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, QUESTION), (8, None), (None, "x")], "item_id long, text string"))
    found = {r.doc_id: (r.item_id, r.reworded) for r in got.collect()}
    assert found[1] == (7, False) and found[2] == (7, True)
    assert found[5] == (7, False)
    assert 3 not in found and 4 not in found and 6 not in found


def test_copies_with_words_put_in_or_left_out_are_found(spark):
    question = "Every evening the old keeper climbs the narrow stairs and lights the great lamp upstairs"
    docs = [
        (1, f"Before. {question.replace('narrow', 'very narrow')} After."),
        (2, question.replace("the narrow", "the steep and rather narrow")),
        (3, question.replace("old ", "")),
        (4, "Every evening the old keeper climbs the narrow " + "word " * 40 + "stairs and lights the great lamp upstairs"),
        (5, QUESTION.replace("Maria buys", "Elena buys").replace("apples to Peter", "red apples to Peter")),  # as in the first test, not the same question
        (6, QUESTION.replace("Maria", "Elena").replace("apples to Peter", "red apples to Peter")),
    ]
    benchmark = spark.createDataFrame([(1, question), (2, QUESTION)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.matched_words, r.reworded) for r in contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found == {(1, 1): (15, False), (2, 1): (15, False), (3, 1): (14, False), (6, 2): (len(QUESTION.split()), True)}


def test_case_line_breaks_and_opening_names_do_not_hide_a_copy(spark):
    german = "Am Morgen kauft Frau Müller in der Großen Straße zwölf Äpfel und gibt ihrem Bruder Jörg davon fünf Stück"
    russian = "Каждое утро Мария покупает на рынке двенадцать яблок и отдаёт пять из них своему брату Петру у дома"
    opening = "Tom has 3 apples. Tom buys 4 more apples at the shop. How many apples does Tom have now?"
    listed = "Kim owns 7 old boats. Kim sells 2 of the boats to a friend. How many boats are left?"
    texts = [german, russian, opening, listed, "On Sunday we visit Kim"]
    docs = [(1, german.upper()), (1, german.lower()), (2, russian.upper()), (1, german.replace(" ", "\n")), (3, opening.replace("Tom", "Ben")), (3, opening.lower().replace("3", "8")), (4, listed.replace("Kim", "Ann"))]
    benchmark = spark.createDataFrame(list(enumerate(texts, start=1)), "item_id long, text string")
    got = contaminated(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: (r.item_id, r.matched_words == r.item_words, r.reworded) for r in got} == {i: (item, True, i > 3) for i, (item, _) in enumerate(docs)}


def test_a_stock_phrase_in_many_questions(spark):
    # 300 questions share a phrase; a document with the phrase is compared with all of them and holds two.
    phrase = "please read the following text with care and answer the question below"
    texts = [f"{phrase} about item {chr(97 + i % 26)}{chr(97 + i // 26)} and what the {i % 17} old keepers of lamp {i} said of its colour then" for i in range(300)]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{texts[40]} and then {texts[250]}"), (2, phrase)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark, least_words=25).collect() if r.matched_words == r.item_words and not r.reworded}
    assert found == {(1, 40), (1, 250)}


def test_odd_rows(spark, odd_documents):
    benchmark = odd_documents.selectExpr("doc_id as item_id", "text", "key").where("item_id in (1, 4, 5, 7)")
    found = {(r.doc_id, r.item_id) for r in contaminated(odd_documents, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (7, 7)}
    assert {r.doc_id for r in clean_documents(odd_documents, benchmark).collect()} == {None, 4, 5, 6, 8, 9, 10}
    assert contaminated(odd_documents.limit(0), benchmark).count() == contaminated(odd_documents, benchmark.limit(0)).count() == 0
