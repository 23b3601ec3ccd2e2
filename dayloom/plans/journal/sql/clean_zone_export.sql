SELECT unnest(['csv', 'json', 'xml']) AS file_format, * FROM journal_clean
