"""The PDF decoding job with a stand-in extractor (no PDF library is needed)."""

from tradelake.sources.files import decode_pdfs


def test_pages_in_order_and_failures_reported(spark):
    # Defined here so that it travels to the Python workers by value.
    def _extractor(content: bytes, password):
        # Stand-in decoder: pages are separated by form feeds; made-up bytes
        # marked PROTECTED need the password, and BAD cannot be read at all.
        if content.startswith(b"BAD"):
            raise ValueError("not a PDF")
        if content.startswith(b"PROTECTED"):
            if password != "secret":
                raise PermissionError("wrong password")
            content = content[len(b"PROTECTED"):]
        return content.decode("utf-8").split("\f")

    files = spark.createDataFrame(
        [("/in/a.pdf", b"page one\fpage two"), ("/in/b.pdf", b"BAD"), ("/in/c.pdf", b"PROTECTEDonly page")],
        "path string, content binary",
    )
    # The executors of this session have no password configured, so the
    # protected file is reported as a failure and the batch continues.
    rows = sorted(tuple(r) for r in decode_pdfs(files.coalesce(1), _extractor, "NOTES_PDF_PASSWORD_UNSET").collect())
    assert rows[0] == ("/in/a.pdf", 1, "page one", None)
    assert rows[1] == ("/in/a.pdf", 2, "page two", None)
    assert rows[2][0] == "/in/b.pdf" and rows[2][1] is None and "not a PDF" in rows[2][3]
    assert rows[3][0] == "/in/c.pdf" and rows[3][1] is None and "wrong password" in rows[3][3]
