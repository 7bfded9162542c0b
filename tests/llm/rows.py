"""Small documents and pages made up for the tests, odd ones included."""

DOCS = "doc_id long, text string, lang string, shard int, bits string"
LONG = " ".join(f"word{i % 997} and{i % 89}" for i in range(30_000))
TEXTS = [
    (0, "The quick brown fox jumps over the lazy dog near the old river bank."),
    (1, "The quick brown fox jumps over the lazy dog near the old river bank."),
    (2, "the QUICK brown fox\tjumps over the lazy dog near the old river bank.\n"),
    (3, None),
    (4, ""),
    (5, "  \n\t "),
    (6, LONG),
    (7, "Ärger über größere Übel, naïve café 東京 \U0001f600 <|endoftext|> <s> don't"),
    (8, "one"),
    (9, "one two three four five"),
    (None, "A text without an id."),
    (None, None),
    (10, "line a\nline b\nline c"),
    (10, "line a\nline b\nline c"),
    (11, "line c\nline a\nline b"),
    (12, "double  spaces   and\n\n\nlines \u2581 here"),
]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, None, -1, "x") for i, t in texts], DOCS).repartition(3)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)
