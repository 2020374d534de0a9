-- Drug lines whose indication is exactly I000001.
SELECT * FROM med WHERE indication = 'I000001'
