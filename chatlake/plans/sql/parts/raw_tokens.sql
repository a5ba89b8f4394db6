list_filter(
    list_transform(
        string_split_regex(
            regexp_replace(${parts/text_without_urls}, ${parts/emoticon}, ' \0 ', 'g'),
            '[' || ${parts/white_space} || ']+'),
        lambda piece: CASE WHEN regexp_full_match(piece, ${parts/emoticon}) THEN piece
                           ELSE regexp_replace(piece, '[^\p{L}\p{N}_]', '', 'g') END),
    lambda token: token <> '')
