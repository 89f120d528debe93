-- dimension_special_members: DuckDB statement of the expected result, over the landed tables as views.
SELECT * FROM (VALUES ('employee', -1, NULL::DATE, 'Not applicable'), ('employee', -2, NULL::DATE, 'Not registered'),
  ('product', -1, NULL::DATE, 'Not applicable'), ('product', -2, NULL::DATE, 'Not registered'),
  ('date', -1, DATE '9999-12-01', NULL), ('date', -2, DATE '9999-12-02', NULL)) t(dimension, member_key, member_date, label)
