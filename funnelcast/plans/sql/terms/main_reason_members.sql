-- uses: segment_members, segment_reasons
SELECT * FROM segment_members SEMI JOIN (FROM segment_reasons WHERE rank <= 5) USING (part, feature)
