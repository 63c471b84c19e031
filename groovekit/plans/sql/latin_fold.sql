-- Expression: the string x with Latin letters folded to ASCII. A letter of the Latin blocks U+00C0-U+024F and
-- U+1E00-U+1EFF whose canonical decomposition starts with an ASCII letter becomes that letter; the letters
-- below that do not decompose fold as listed; other scripts stay as they are.
replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
  translate(
    array_to_string(list_transform(string_split(x, ''), lambda ch:
      CASE WHEN (unicode(ch) BETWEEN 192 AND 591 OR unicode(ch) BETWEEN 7680 AND 7935)
                AND regexp_full_match(strip_accents(ch), '[A-Za-z]') THEN strip_accents(ch) ELSE ch END), ''),
    'ØøŁłĐđÐðĦħıŦŧĿŀƀƗɨ', 'OoLlDdDdHhiTtLlbIi'),
  'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'þ', 'th'), 'Þ', 'TH'), 'ĳ', 'ij'), 'Ĳ', 'IJ'), 'ẞ', 'SS')
