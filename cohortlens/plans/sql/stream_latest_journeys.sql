-- uses: latest_journeys
-- The streamed latest state must equal the batch latest state row for row.
SELECT * FROM latest_journeys
