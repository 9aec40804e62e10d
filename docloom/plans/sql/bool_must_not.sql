SELECT _id, 0.0::DOUBLE AS _score FROM user_docs
WHERE NOT coalesce(list_has_any(regexp_extract_all(lower(name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+'), ['张', '三']), false) AND NOT coalesce(age = 22, false)
