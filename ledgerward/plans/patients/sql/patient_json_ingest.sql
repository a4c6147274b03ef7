-- uses: uploaded_records
FROM uploaded_records
