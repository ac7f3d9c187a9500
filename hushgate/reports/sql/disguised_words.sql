WITH strings AS (
    SELECT seq, unnest(regexp_split_to_array(masked, replace($blank, '*', '+'))) AS string FROM judged_now
    UNION ALL
    SELECT NULL, entry FROM final_words WHERE regexp_full_match(entry, '\pL+')
), skeletons AS (
    SELECT seq, string,
           list_filter(letters, lambda letter, place: place = 1 OR letter <> letters[place - 1]) AS skeleton
    FROM (SELECT *, regexp_extract_all(translate(lower(string), '01345', 'oieas'), '\pL') AS letters FROM strings)
)
SELECT listed.string AS entry, used.string AS spelling, count(DISTINCT used.seq) AS messages
FROM skeletons listed JOIN skeletons used USING (skeleton)
WHERE listed.seq IS NULL AND used.seq IS NOT NULL AND len(skeleton) >= 4
GROUP BY entry, spelling
