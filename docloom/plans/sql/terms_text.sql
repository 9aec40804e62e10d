SELECT _id, 1.0::DOUBLE AS _score FROM user_docs
WHERE list_has_any(regexp_extract_all(lower(name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+'), ['王', 'LI', '王五', 'the'])
