-- uses: mapped_staged
SELECT row_id, country_name, year, country_key, time_key FROM mapped_staged
