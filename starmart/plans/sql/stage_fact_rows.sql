-- include: star
-- Staged fact rows of every source before quarantine and merge.
SELECT * FROM staged
