WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), named AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(range(len(words)), lambda i: {'start': i, 'label': CASE
            WHEN words[i + 1:i + 2] = ['mit', 'license'] THEN 'mit'
            WHEN words[i + 1:i + 2] = ['apache', 'license'] THEN 'apache'
            WHEN words[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl' END}),
        lambda place: place.label IS NOT NULL) AS places
    FROM worded
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word,
       places[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(
           list_transform(places, lambda place: place.label))), ','), '') AS base_labels
FROM named
