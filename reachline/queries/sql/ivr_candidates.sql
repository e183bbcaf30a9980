-- uses: master_variants, repeat_failure_phones
SELECT * FROM master_variants v ANTI JOIN repeat_failure_phones USING (phone) WHERE @valid(v)
