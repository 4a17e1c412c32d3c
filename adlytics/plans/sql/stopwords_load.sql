-- Distinct stop words.
WITH stopwords AS (
  SELECT DISTINCT split_part(value, chr(9), 1) AS word FROM stop_word_lines
)
SELECT word FROM stopwords
