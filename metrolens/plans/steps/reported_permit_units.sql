-- uses: canonical_permit_records
SELECT file_path, line_no, permit_1unit, permit_2unit, permit_3to4unit, permit_5plus FROM canonical_permit_records
