-- The distinct five-word shingles of a table of "id" and "words". A shorter text is one shingle.
SELECT DISTINCT id, unnest([
    array_to_string(words[start : start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))
]) AS shingle
FROM ${source}
WHERE len(words) > 0
