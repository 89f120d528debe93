"""The JDBC import's read plan, checked with a stand-in reader (no database)."""

from strata.sources import jdbc


class _Rows:
    def __init__(self, row):
        self._row = row

    def first(self):
        return self._row


class _Reader:
    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                               n=numPartitions, props=properties))
        return _Rows((7, 250007)) if table.startswith("(SELECT") else "table"


class _Session:
    def __init__(self):
        self.read = _Reader()


def test_read_is_split_over_the_column_range():
    s = _Session()
    out = jdbc.jdbc_read(s, "jdbc:example://db", "purchasing.po_lines", "purchase_order_detail_id", 16,
                         {"user": "reader"})
    assert out == "table"
    bounds, full = s.read.calls
    assert "MIN(purchase_order_detail_id)" in bounds["table"] and "purchasing.po_lines" in bounds["table"]
    assert (full["column"], full["lower"], full["upper"], full["n"]) == ("purchase_order_detail_id", 7, 250007, 16)
    assert full["props"]["fetchsize"] == "10000" and full["props"]["user"] == "reader"


def test_empty_table_still_reads():
    s = _Session()
    s.read.jdbc = lambda url, table, **kw: (_Rows((None, None)) if table.startswith("(SELECT") else kw)
    kw = jdbc.jdbc_read(s, "jdbc:example://db", "t", "id", 4)
    assert kw["lowerBound"] == 0 and kw["upperBound"] == 1
