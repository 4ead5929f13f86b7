-- Word events not blocked by an earlier or timeless block of the exact word.
SELECT w.word_id, w.word, w.ts, w.arrived_at FROM word_events w
WHERE NOT EXISTS (SELECT 1 FROM block_words b
                  WHERE b.word = w.word AND (b.blocked_at IS NULL OR b.blocked_at <= w.ts))
